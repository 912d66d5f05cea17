"""A Merkle manifest of a dataset: one root digest for all rows, and for each row a proof that it belongs to them.

Every digest is the SHA-256 of the digests below it, as lowercase hex text. A level of the tree comes from the one below by
a pivot: the children of one parent are spread over slot columns. Those columns joined together give the parent's digest,
and without a child's own slot they are its siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.llm.ranking import numbered
from skymart.session import checkpointed, stored

#: Most children of a node.
FANOUT = 8
#: For a node and each one above it, from the bottom up: the digests of the siblings before it and of those after it.
PATH = "array<struct<before: string, after: string>>"

_SLOTS = [f"slot{i}" for i in range(FANOUT)]


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in UTF-8 bytes, a colon and its text, or ``-`` if it is null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _parents(nodes: DataFrame) -> DataFrame:
    """The level above: every FANOUT consecutive nodes of a tree get one parent; a tree's single node stays as it is.

    Nodes have tree, position, digest and n, the number of nodes that their tree has on the level. Parents also have
    the slot columns, and their own children's n as ``below``.
    """
    slot = F.pmod("position", F.lit(FANOUT))
    children = [F.max(F.when(slot == i, F.col("digest"))).alias(name) for i, name in enumerate(_SLOTS)]
    runs = nodes.groupBy("tree", F.floor(F.col("position") / FANOUT).alias("position"), F.col("n").alias("below")).agg(*children)
    joined = F.when(F.col("below") > 1, F.sha2(F.concat_ws("", *_SLOTS), 256)).otherwise(F.col("slot0"))
    return runs.withColumn("n", F.ceil(F.col("below") / FANOUT)).withColumn("digest", joined)


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves and all levels above them, up to the one where every tree has a single node."""
    levels, most = [leaves], leaves.agg(F.max("n")).first()[0] or 1
    while most > 1:
        levels.append(stored(_parents(levels[-1])))
        most = -(-most // FANOUT)
    return levels


def _siblings(slot: int) -> Column:
    """What the parent's slot columns hold before and after the given one."""
    names = [f"parent.{name}" for name in _SLOTS]
    return F.struct(F.concat_ws("", F.lit(""), *names[:slot]).alias("before"), F.concat_ws("", F.lit(""), *names[slot + 1 :]).alias("after"))


def _with_paths(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """The nodes with ``subroot`` and ``root`` of their parents, and with their parents' path after their own siblings."""
    above = parents.select("tree", F.col("position").alias("up"), F.struct("below", *_SLOTS, "path").alias("parent"), "subroot", "root")
    slot = F.pmod("position", F.lit(FANOUT))
    own = F.coalesce(*(F.when(slot == i, _siblings(i)) for i in range(FANOUT)))
    path = F.when(F.col("parent.below") > 1, F.concat(F.array(own).cast(PATH), "parent.path")).otherwise(F.col("parent.path"))
    return (nodes.withColumn("up", F.floor(F.col("position") / FANOUT)).join(above, ["tree", "up"])
            .withColumn("path", path).drop("up", "parent"))


def _down(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with their paths, from those of the top level's nodes."""
    for nodes in reversed(levels[:-1]):
        tops = _with_paths(nodes, tops)
    return tops


def prove(rows: DataFrame, leaf: str, group: str, key: str) -> DataFrame:
    """The rows with ``subroot``, ``root`` and ``path``: the top digests above each row's ``leaf``, and its siblings on the way.

    Rows of one ``group`` form a tree in the order of ``key``; the groups' top digests, ordered by group, form the tree
    whose top is ``root``. Nulls come first in both orders. Rows with equal keys are ordered by leaf, and repeated rows
    get a leaf each. A group may hold any share of the rows. An empty table gives an empty result.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = checkpointed(rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("digest"), F.struct(*rows.columns).alias("row")))
    levels = _levels(stored(numbered(kept, "tree", [F.col("key").asc_nulls_first(), F.col("digest")]).drop("key")))
    subroots = checkpointed(levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("member"), "digest"))
    upper = _levels(checkpointed(numbered(subroots, "tree", [F.col("member")])))
    top = upper[-1].withColumn("subroot", F.lit(None).cast("string")).withColumn("root", F.col("digest")).withColumn("path", F.array().cast(PATH))
    known = _down(upper, top).select(F.col("member").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return _down(levels, levels[-1].join(known, "tree")).select("row.*", "subroot", "root", "path")


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the bottom up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of a path; it equals the manifest's root only for the leaf it was made of."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def verify(docs: DataFrame, found: str, key: str = "doc_id", text: str = "text", group: str = "lang",
           others: tuple[str, ...] = ("source", "lang", "n_chars")) -> DataFrame:
    """Check the texts that a later reading ``found`` against a manifest of the documents as they were.

    One row per document: ``key``, its leaf, the subroot of its group, the root, proof_sha256 (the digest of its siblings),
    folded_root (the root that the found text leads to) and verified, whether that is the manifest's root. A null text
    differs from an empty one. Other columns of ``docs`` play no part.
    """
    fields = [F.col(key), *(F.col(name) for name in others)]
    leaves = docs.select(F.col(key).alias("key"), F.col(group).alias("group"), row_digest(*fields, F.col(text)).alias("leaf"),
                         row_digest(*fields, F.col(found)).alias("found"))
    back = folded(F.col("found"), F.col("path"))
    return prove(leaves, "leaf", "group", "key").select(
        F.col("key").alias(key), "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
        back.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
