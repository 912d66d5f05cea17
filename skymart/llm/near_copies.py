"""Near-duplicate documents by min-max hashing of their word shingles.

One permutation of all shingle codes gives two signature values, its smallest and its largest, so a signature
needs half as many permutations as values. Documents that agree on a band of values are candidates, and each
link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.llm.words import map_rows, mix, shingles
from skymart.operators.graph import connected_components
from skymart.session import checkpointed


#: Documents in a block.
BLOCK = 256


def signature(codes: np.ndarray, bands: int, rows: int) -> list[int]:
    """One key per band of ``rows`` values: half of the bands hold smallest values, half largest ones.

    A pair of sets of similarity s agrees on a given band with probability s ** ``rows``.
    """
    count = bands // 2 * rows
    seeds = mix(np.arange(1, 2 * count + 1, dtype=np.uint64))
    masks, factors = seeds[:count], seeds[count:] | np.uint64(1)
    low, high = np.full(count, ~np.uint64(0)), np.zeros(count, np.uint64)
    for at in range(0, len(codes), 1024):
        shuffled = (codes[at : at + 1024, None] ^ masks) * factors
        np.minimum(low, shuffled.min(0), out=low)
        np.maximum(high, shuffled.max(0), out=high)
    values = np.concatenate((low, high)).reshape(-1, rows)
    weights = mix(np.arange(values.size, dtype=np.uint64) + np.uint64(1 << 40)).reshape(values.shape) | np.uint64(1)
    return mix((mix(values) * weights).sum(1, dtype=np.uint64)).view(np.int64).tolist()


def sketches(docs: DataFrame, key: str, text: str, width: int, bands: int, rows: int) -> DataFrame:
    """(id, size, same, bands): shingle count, a 128-bit digest that equal sets share, and the band keys."""
    def sketch() -> Callable[..., tuple]:
        def apply(k: int, t: str | None) -> tuple:
            codes = shingles(t, width)
            return k, len(codes), xxhash.xxh3_128_digest(codes.tobytes()), signature(codes, bands, rows) if len(codes) else []
        return apply

    return map_rows(docs.select(F.col(key).cast("long"), text), sketch, "id long, size long, same binary, bands array<long>")


def _links_to_first(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (src, dst) between the first document of each band and its others.

    Two documents alone in a band are always compared. In larger bands, a document is compared only with the smallest of
    the first ones it meets, so that a large group of near copies, which shares many bands, makes one pair each.
    """
    first = shared.groupBy("band").agg(F.min(F.struct("id", "size", "common")).alias("first"), (F.count("*") == 2).alias("alone"))
    most = F.least("common", "first.common")
    pairs = shared.join(first, "band").filter((F.col("id") != F.col("first.id")) & (100 * most >= percent * (F.col("size") + F.col("first.size") - most)))
    met = pairs.groupBy(F.col("id").alias("dst")).agg(
        F.min(F.when(~F.col("alone"), F.col("first.id"))).alias("least"), F.collect_set(F.when(F.col("alone"), F.col("first.id"))).alias("others"))
    both = (met.select(F.explode(F.array_distinct(F.array_compact(F.concat("others", F.array("least"))))).alias("src"), "dst")
            .join(sets.toDF("dst", "codes"), "dst").join(sets.toDF("src", "others"), "src"))
    common = F.size(F.array_intersect("codes", "others"))
    return both.filter(100 * common >= percent * (F.size("codes") + F.size("others") - common)).select("src", "dst")


def common_counts(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many codes each set in ``a`` shares with each set in ``b``."""
    codes_a, codes_b = np.concatenate(a), np.concatenate(b)
    both = np.intersect1d(codes_a, codes_b)
    counts = np.zeros((len(a), len(b)), np.float32)
    for at in range(0, len(both), 4096):
        part = both[at : at + 4096]
        held = []
        for sets, codes in ((a, codes_a), (b, codes_b)):
            place = np.minimum(np.searchsorted(part, codes), len(part) - 1)
            hit = part[place] == codes
            matrix = np.zeros((len(sets), len(part)), np.float32)
            matrix[np.repeat(np.arange(len(sets)), [len(s) for s in sets])[hit], place[hit]] = 1
            held.append(matrix)
        counts += held[0] @ held[1].T
    return counts


def _band_links(shared: DataFrame) -> DataFrame:
    """Links (src, dst) that join all documents of every band.

    A document is linked with the smallest of its bands' first documents only, and that one with the others. Near copies
    meet the same first documents in many bands, so a large group needs about one link a document, not one a band.
    """
    first = shared.groupBy("band").agg(F.min("id").alias("first"))
    met = shared.join(first, "band").groupBy("id").agg(F.collect_set("first").alias("firsts"))
    return met.select(F.array_min("firsts").alias("src"), F.explode(F.array_union("firsts", F.array("id"))).alias("dst")).filter("src != dst").distinct()


def _links_in_blocks(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (src, dst) between components that share a band, with one link for every two components at least.

    Documents that bands connect are dealt to blocks, and every two blocks meet in a row of their own, so a large
    group is neither gathered in one task nor written out as pairs.
    """
    groups = checkpointed(connected_components(shared.select(F.col("id").alias("node")), _band_links(shared)))
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = groups.join(sizes, "component").select(F.col("component").alias("group"), F.col("node").alias("id"), "blocks",
                                                   F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block"))
    own = shared.select("id", "component").distinct()
    packed = checkpointed(dealt.join(own, "id").join(sets, "id").groupBy("group", "block", "blocks").agg(
        F.collect_list(F.struct("id", "component", "codes")).alias("docs")))
    met = packed.select("group", "docs", F.explode(F.sequence("block", F.col("blocks") - 1)).alias("block")).join(
        packed.select("group", "block", F.col("docs").alias("others")), ["group", "block"])

    def columns(docs: pa.StructArray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        ids, components, codes = docs.flatten()
        return ids.to_numpy(), components.to_numpy(), [c.values.to_numpy() for c in codes]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, others in zip(batch.column("docs"), batch.column("others"), strict=True):
                (ids_a, part_a, a), (ids_b, part_b, b) = columns(docs.values), columns(others.values)
                common = common_counts(a, b)
                either = np.array([len(s) for s in a])[:, None] + np.array([len(s) for s in b]) - common
                i, j = np.nonzero((100 * common >= percent * either) & (part_a[:, None] != part_b))
                one = np.unique(np.stack((part_a[i], part_b[j])), axis=1, return_index=True)[1]
                yield pa.RecordBatch.from_arrays([pa.array(ids_a[i[one]]), pa.array(ids_b[j[one]])], ["src", "dst"])

    return met.select("docs", "others").mapInArrow(run, "src long, dst long")


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 75,
                bands: int = 40, rows: int = 4) -> DataFrame:
    """One row per document: ``key``, n_shingles, component_id and kept.

    Documents link if 100 times the shingles they share is at least ``percent`` times those that either has.
    component_id is the smallest key that links reach; ``kept`` marks that document. A null, empty or blank
    text has no shingles and no links. Keys must be unique whole numbers. With the standard bands a pair at
    exactly 0.75 becomes a candidate with probability 0.9999997, more similar pairs more surely.

    Equal sets are one class from the start. A candidate with over a quarter of its shingles to itself can have no
    link and leaves, so a passage that many documents quote makes no pairs of them.
    Then every band compares its first document with the others, and only where that leaves several components,
    their documents are compared in blocks.
    """
    sketched = checkpointed(sketches(docs, key, text, width, bands, rows))
    classes = sketched.filter("size > 0").groupBy("same").agg(F.min("id").alias("class"))
    members = checkpointed(sketched.filter("size > 0").join(classes, "same").select("id", "class"))
    banded = (sketched.join(members.filter("id = class").select("id"), "id", "left_semi")
              .select("id", "size", F.explode("bands").alias("band")))
    several = banded.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band")
    shared = checkpointed(banded.join(several, "band").withColumn("component", F.col("id")))
    nodes = shared.select(F.col("id").alias("node")).distinct()

    def shingled() -> Callable[..., tuple]:
        return lambda k, t: (k, shingles(t, width).view(np.int64).tolist())

    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sets = checkpointed(map_rows(texts.join(nodes, F.col("id") == F.col("node"), "left_semi"), shingled, "id long, codes array<long>"))
    single = sets.select("id", F.explode("codes").alias("code")).groupBy("code").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    alone = single.filter("n = 1").groupBy("id").agg(F.count("*").alias("alone"))
    shared = shared.join(alone, "id", "left").withColumn("common", F.col("size") - F.coalesce("alone", F.lit(0))).drop("alone")
    shared = checkpointed(shared.filter(100 * F.col("common") >= percent * F.col("size")))
    links = checkpointed(_links_to_first(shared, sets, percent))
    components = connected_components(nodes, links)
    shared = shared.drop("component").join(components.withColumnRenamed("node", "id"), "id")
    split = shared.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
    shared = checkpointed(shared.join(split.filter("low < high and n > 2").select("band"), "band", "left_semi"))
    if not shared.isEmpty():
        components = connected_components(nodes, links.unionByName(checkpointed(_links_in_blocks(shared, sets, percent))))
    by_class = members.join(components, F.col("class") == F.col("node"), "left").select("id", F.coalesce("component", "class").alias("component"))
    return sketched.join(by_class, "id", "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"))
