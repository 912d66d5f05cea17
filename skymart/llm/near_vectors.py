"""Near-duplicate embeddings: all pairs above a cosine, by traversing cover trees in pairs.

A coarse tree level splits the vectors into cells. Cells go on in blocks of bounded size, and only blocks whose
cells can hold a close pair by their centres and radii meet; there, two cover trees are searched at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.llm.covertree import close_nodes, nearest, net, tree
from skymart.llm.vectors import element_type, usable_vectors
from skymart.llm.words import map_rows
from skymart.operators.graph import connected_components
from skymart.session import checkpointed

#: Vectors in a block, and vectors looked at to choose at most so many cells.
BLOCK = 8192
SAMPLE = 8192
MOST_CELLS = 1024


def units(raw: np.ndarray) -> np.ndarray:
    scaled = raw / np.abs(raw).max(1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _links(a: np.ndarray, b: np.ndarray, reach: float, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of linked pairs of unit vectors; single precision decides all but the pairs next to the limit."""
    small_a, small_b = a.astype(np.float32), b.astype(np.float32)
    for rows, columns in close_nodes(tree(small_a), tree(small_b), reach):
        i, j = np.nonzero((cosines := small_a[rows] @ small_b[columns].T) >= least - 1e-5)
        unsure = np.flatnonzero(cosines[i, j] < least + 1e-5)
        i, j = rows[i], columns[j]
        sure = np.ones(len(i), bool)
        sure[unsure] = np.einsum("ij,ij->i", a[i[unsure]], b[j[unsure]]) >= least
        yield i[sure], j[sure]


def _groups(i: np.ndarray, j: np.ndarray, count: int) -> np.ndarray:
    """The smallest place that links reach from each of ``count`` places."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[i], label[j])
        before = label.copy()
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        label = label[label]
        if (label == before).all():
            return label


def near_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.95) -> DataFrame:
    """One row per vector: ``key``, n_links, component_id and kept.

    Vectors link if their cosine is at least ``least``, in double precision. n_links counts the others linked
    directly; component_id is the smallest key that links reach, and ``kept`` marks that vector. Vectors that are
    null, empty, zero or hold null or non-finite components, and vectors of different lengths, do not link. Keys
    must be unique whole numbers.
    """
    own = usable_vectors(df, key, vector)
    kind = element_type(own)
    classes = checkpointed(own.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                           .withColumn("width", F.size("vector")))
    members = own.join(classes.select("vector", F.col("id").alias("class"), "copies"), "vector").select("id", "class", "copies")
    found = None
    for width, count in sorted(map(tuple, classes.groupBy("width").count().collect())):
        part = _close_in_classes(classes.filter(F.col("width") == width), count, kind, least)
        found = part if found is None else found.unionByName(part)
    all_ids = df.select(F.col(key).cast("long").alias("id"))
    if found is None:
        return all_ids.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = checkpointed(found)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("node")).distinct(), found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    joined = (members.join(links.withColumnRenamed("id", "class"), "class", "left")
              .join(components.withColumnRenamed("node", "class"), "class", "left")
              .select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "class").alias("component")))
    return all_ids.join(joined, "id", "left").select(
        F.col("id").alias(key), F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"))


def _close_in_classes(classes: DataFrame, count: int, kind: type, least: float) -> DataFrame:
    """(id, links, root): for each meeting of blocks, how many vectors a class links with, and a class of its group."""
    reach = float(np.sqrt(2 - 2 * least))
    looked_at = classes.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(min(1.0, SAMPLE / count) * 1_000_000) + 1)
    sample = units(np.array([row[0] for row in looked_at.select("vector").collect()] or [classes.first().vector], kind))
    centres = sample[net(sample, reach, min(MOST_CELLS, 1 + count // BLOCK))]

    def locate() -> Callable[..., tuple]:
        def apply(k: int, copies: int, v: list[float]) -> tuple:
            cell, distance = nearest(units(np.array([v], kind)), centres)
            return k, copies, v, int(cell[0]), float(distance[0])
        return apply

    vector = classes.schema["vector"].dataType.simpleString()
    located = checkpointed(map_rows(classes.select("id", "copies", "vector"), locate, f"id long, copies long, vector {vector}, cell int, distance double"))
    cells = {row.cell: row for row in located.groupBy("cell").agg(F.max("distance").alias("radius"), F.count("*").alias("n")).collect()}
    blocks = {cell: 1 + row.n // BLOCK for cell, row in cells.items()}
    radii = np.array([cells[i].radius if i in cells else -np.inf for i in range(len(centres))])
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    meetings = np.argwhere(np.triu(apart <= radii[:, None] + radii + reach + 1e-6)).tolist()
    spark = classes.sparkSession
    sizes = spark.createDataFrame(list(blocks.items()), "cell int, blocks int")
    located = located.join(F.broadcast(sizes), "cell").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    packed = located.groupBy("cell", "block").agg(F.collect_list(F.struct("id", "copies", "vector")).alias("rows"))
    packed = checkpointed(packed.select("cell", "block", "rows.id", "rows.copies", F.flatten("rows.vector").alias("vectors")))
    pairs = spark.createDataFrame(meetings, "cell int, other int").join(F.broadcast(sizes), "cell").join(
        F.broadcast(sizes.toDF("other", "other_blocks")), "other").select(
        "cell", "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "other_blocks").select(
        "cell", "other", "block", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1)).alias("other_block")).filter(
        "cell < other or block <= other_block")
    left = pairs.join(packed, ["cell", "block"])
    both = left.join(packed.toDF("other", "other_block", "other_id", "other_copies", "other_vectors"), ["other", "other_block"])
    both = both.select("id", "copies", "vectors", "other_id", "other_copies", "other_vectors")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids_a, copies_a, a, ids_b, copies_b, b = (column[k].values.to_numpy() for column in batch.columns)
                a, b = units(a.reshape(len(ids_a), -1)), units(b.reshape(len(ids_b), -1))
                yield from _report(ids_a, copies_a, ids_b, copies_b, list(_links(a, b, reach, least)))

    return both.mapInArrow(run, "id long, links long, root long")


def _report(ids_a: np.ndarray, copies_a: np.ndarray, ids_b: np.ndarray, copies_b: np.ndarray, links: list[tuple]) -> Iterator[pa.RecordBatch]:
    """Sums of links and groups within one meeting of two blocks, or of a block with itself."""
    ids, copies = np.unique(np.concatenate((ids_a, ids_b)), return_index=True)
    copies = np.concatenate((copies_a, copies_b))[copies]
    place_a, place_b = np.searchsorted(ids, ids_a), np.searchsorted(ids, ids_b)
    i = np.concatenate([place_a[x] for x, _ in links] or [np.empty(0, int)])
    j = np.concatenate([place_b[y] for _, y in links] or [np.empty(0, int)])
    i, j = i[i != j], j[i != j]
    if not len(i):
        return
    count = np.bincount(i, copies[j], len(ids))
    if ids_a[0] not in ids_b:
        count += np.bincount(j, copies[i], len(ids))
    linked = np.flatnonzero(count)
    yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(count[linked].astype(np.int64)), pa.array(ids[_groups(i, j, len(ids))[linked]])], ["id", "links", "root"])
