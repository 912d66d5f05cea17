"""Approximate nearest neighbours by inner product: a neighbour graph built by NN-descent, and greedy search on it.

Random groups of vectors give every vector first neighbours. Each round then joins neighbours of neighbours, since
two neighbours of one vector are often neighbours of each other. A query walks the graph from its own vertex,
always on from the best vertices found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.llm.vectors import random_rows, usable_vectors
from skymart.llm.words import small_batches
from skymart.session import checkpointed

#: Vectors in one random group, and queries whose vectors are sent to every task at once.
GROUP = 2048
QUERY_BLOCK = 20_000
#: Queries that are compared with all vectors at once, where the graph gave them too few.
SCAN_BLOCK = 1000

_NEAR = "id long, near array<struct<gap: float, id: long>>"


def _nearest_lists(ids: np.ndarray, vectors: np.ndarray, most: int, worst: np.ndarray | None = None) -> pa.RecordBatch | None:
    """For each vector the ``most`` others with the largest inner products, as far as their gap beats ``worst``."""
    most = min(most, len(ids) - 1)
    if most < 1:
        return None
    gaps = -(vectors @ vectors.T)
    np.fill_diagonal(gaps, np.inf)
    best = np.argpartition(gaps, most - 1, 1)[:, :most]
    found = np.round(np.take_along_axis(gaps, best, 1), 5).astype(np.float32)
    good = found < (np.inf if worst is None else worst[:, None])
    places = np.concatenate(([0], np.cumsum(good.sum(1)))).astype(np.int32)
    pairs = pa.StructArray.from_arrays([pa.array(found[good]), pa.array(ids[best[good]])], ["gap", "id"])
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.ListArray.from_arrays(places, pairs)], ["id", "near"])


def _best_lists(lists: DataFrame, size: int) -> DataFrame:
    """One list per id of its ``size`` nearest in all of its lists."""
    every = F.array_sort(F.array_distinct(F.flatten(F.collect_list("near"))))
    return lists.groupBy("id").agg(F.slice(every, 1, size).alias("near"))


def _first_lists(vectors: DataFrame, width: int, count: int, size: int, tables: int) -> DataFrame:
    """Neighbours within random groups, ``tables`` times over.

    A group holds the vectors that point most along the same one of some random directions. There are at most
    ``width`` of these at a time, so many vectors are told apart by several sets of directions, one after the other.
    Groups that are still larger, as of copies, are split at random.
    """
    sides, rest = [], count / GROUP
    while not sides or rest >= 2:
        sides.append(max(1, min(width, round(rest / 2))))
        rest /= 2 * sides[-1]
    turns = [[random_rows(i + tables * level, width, n) for level, n in enumerate(sides)] for i in range(tables)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("vector").flatten().to_numpy().reshape(-1, width)
            for i, levels in enumerate(turns):
                cell = np.full(len(points), i)
                for turn in levels:
                    along = np.hstack((points @ turn, -(points @ turn)))
                    cell = cell * along.shape[1] + along.argmax(1)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cell)], ["id", "cell"])

    placed = vectors.mapInArrow(place, "id long, cell long")
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / (2 * GROUP)).alias("parts"))
    grouped = placed.join(sizes, "cell").select("id", "cell", F.pmod(F.xxhash64("id", "cell"), F.col("parts")).alias("part"))

    def search(group: pa.Table) -> pa.Table:
        points = group.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, width)
        found = _nearest_lists(group.column("id").to_numpy(), points, size)
        return pa.Table.from_batches([found] if found else [], None if found else pa.schema(
            [("id", pa.int64()), ("near", pa.list_(pa.struct([("gap", pa.float32()), ("id", pa.int64())])))]))

    return grouped.join(vectors, "id").groupBy("cell", "part").applyInArrow(search, _NEAR)


def _both_ways(graph: DataFrame, most: int) -> DataFrame:
    """(id, other): the ``most`` nearest in each vertex's list, and the ``most`` nearest vertices whose lists name it."""
    edges = graph.select("id", F.explode(F.slice("near", 1, most)).alias("to")).select("id", F.col("to.id").alias("other"), "to.gap")
    nearest = Window.partitionBy("id").orderBy("gap", "other")
    back = edges.select(F.col("other").alias("id"), F.col("id").alias("other"), "gap")
    back = back.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= most)
    return edges.select("id", "other").unionByName(back.select("id", "other")).distinct()


def _descend(graph: DataFrame, vectors: DataFrame, width: int, size: int, sampled: int) -> DataFrame:
    """One round: every vertex introduces its neighbours, either way, to each other."""
    worst = F.when(F.size("near") < size, float("inf")).otherwise(F.element_at("near", -1)["gap"]).cast("float")
    guests = vectors.join(graph.select("id", worst.alias("worst")), "id").select(F.col("id").alias("other"), "worst", "vector")
    met = _both_ways(graph, sampled).join(guests, "other").groupBy("id").agg(F.collect_list(F.struct("other", "worst", "vector")).alias("guests"))

    def introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, worst, points = (column.to_numpy() if i < 2 else column.flatten().to_numpy().reshape(-1, width)
                                  for i, column in enumerate(batch.column("guests").flatten().flatten()))
            ends = np.cumsum(batch.column("guests").value_lengths().to_numpy())
            found = (_nearest_lists(ids[a:b], points[a:b], 8, worst[a:b]) for a, b in zip([0, *ends[:-1]], ends, strict=True))
            if found := [part for part in found if part]:
                whole = pa.Table.from_batches(found).combine_chunks()
                yield from whole.filter(pa.compute.greater(pa.compute.list_value_length(whole.column("near")), 0)).to_batches()

    return _best_lists(graph.unionByName(met.select("guests").mapInArrow(introduce, _NEAR)), size)


def _share_new(before: DataFrame, after: DataFrame) -> float:
    """The share of all neighbours in the lists ``after`` that the lists ``before`` do not have."""
    both = after.join(before.select("id", F.col("near.id").alias("old")), "id", "left")
    new = F.size(F.array_except("near.id", F.coalesce("old", F.array().cast("array<long>"))))
    found, total = both.agg(F.sum(new), F.sum(F.size("near"))).first()
    return (found or 0) / (total or 1)


def neighbour_graph(vectors: DataFrame, width: int, size: int = 30, tables: int = 8, settled: float = 0.001, sampled: int = 15) -> DataFrame:
    """(id, near): up to ``size`` approximate nearest neighbours of every vector, nearest first, as (gap, id).

    A gap is the negative inner product. ``vectors`` has id and vector, all ``width`` long. Rounds go on until one
    brings no more than the share ``settled`` of new neighbours.
    """
    graph = checkpointed(_best_lists(_first_lists(vectors, width, vectors.count(), size, tables), size))
    new = 1.0
    while new > settled:
        before, graph = graph, checkpointed(_descend(graph, vectors, width, size, sampled))
        new = _share_new(before, graph)
    return graph


def _walk(queries: DataFrame, graph: DataFrame, vectors: DataFrame, beam: int) -> DataFrame:
    """(query, id, score): the ``beam`` best vertices that a greedy search from each query's own vertex meets."""
    rows = sorted(map(tuple, queries.select("id", "vector").collect()))
    ids, points = np.array([row[0] for row in rows]), np.array([row[1] for row in rows], np.float64)
    shared = queries.sparkSession.sparkContext.broadcast((ids, points))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, points = shared.value
        for batch in batches:
            met = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.float64)
            scores = np.einsum("ij,ij->i", points[np.searchsorted(ids, batch.column("query").to_numpy())], met)
            yield pa.RecordBatch.from_arrays([batch.column("query"), batch.column("id"), pa.array(scores)], ["query", "id", "score"])

    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    next_best = Window.partitionBy("query", "done").orderBy(F.desc("score"), "id")
    state = queries.select(F.col("id").alias("query"), "id", F.lit(float("inf")).alias("score"), F.lit(False).alias("done"), F.lit(True).alias("next"))
    while not state.filter("next").isEmpty():
        ahead = state.filter("next").select("query", F.col("id").alias("at")).join(graph.withColumnRenamed("id", "at"), "at")
        met = ahead.select("query", F.explode("others").alias("id")).distinct().join(vectors, "id").select("query", "id", "vector")
        found = met.filter("query != id").mapInArrow(score, "query long, id long, score double")
        merged = (state.select("query", "id", "score", (F.col("done") | F.col("next")).alias("done"))
                  .unionByName(found.withColumn("done", F.lit(False))).groupBy("query", "id").agg(F.max("score").alias("score"), F.max("done").alias("done")))
        kept = merged.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= beam + 1).drop("rank")
        state = checkpointed(kept.withColumn("next", ~F.col("done") & (F.row_number().over(next_best) <= beam // 2)))
    return state.filter("query != id").select("query", "id", "score")


def _scan(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """(query, id, score): each task's ``k`` nearest vectors to every query, among which are the nearest of all."""
    rows = sorted(map(tuple, queries.select("id", "vector").collect()))
    ids, points = np.array([row[0] for row in rows]), np.array([row[1] for row in rows], np.float64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best_ids, best = np.zeros((len(ids), 0), np.int64), np.zeros((len(ids), 0))
        for batch in small_batches(batches):
            others = batch.column("id").to_numpy()
            scores = points @ batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.float64).T
            scores[ids[:, None] == others] = -np.inf
            best_ids, best = np.hstack((best_ids, np.tile(others, (len(ids), 1)))), np.hstack((best, scores))
            first = np.lexsort((best_ids, -best))[:, :k]
            best_ids, best = np.take_along_axis(best_ids, first, 1), np.take_along_axis(best, first, 1)
        query, place = np.nonzero(best > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(best_ids[query, place]), pa.array(best[query, place])], ["query", "id", "score"])

    return vectors.mapInArrow(score, "query long, id long, score double")


def _completed(found: DataFrame, queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """What the walks found, but for queries that met fewer than ``k`` vertices the nearest of all vectors.

    Few vectors are so far from all others that the graph does not lead on from them.
    """
    enough = found.groupBy("query").count().filter(F.col("count") >= min(k, vectors.count() - 1)).select(F.col("query").alias("id"))
    short = checkpointed(queries.join(enough, "id", "left_anti"))
    blocks = -(-short.count() // SCAN_BLOCK)
    whole = found.join(short.select(F.col("id").alias("query")), "query", "left_anti") if blocks else found
    for block in range(blocks):
        whole = whole.unionByName(_scan(short.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block), vectors, k))
    return whole


def nearest_neighbours(df: DataFrame, is_query: str, key: str = "vec_id", vector: str = "embedding", k: int = 20, beam: int = 120) -> DataFrame:
    """The ``k`` nearest rows found for every row that the condition ``is_query`` selects: query_id, rank, ``key``, score.

    Nearness is the inner product in double precision, largest first and ties to the smaller key; a row is never
    its own neighbour. If there are fewer candidates than ``k``, all of them are returned. Vectors that are null,
    empty, zero or hold null or non-finite components take no part, and only vectors of one length meet. Keys must
    be unique whole numbers. A wider ``beam`` finds more of the true neighbours and costs more.
    """
    own = usable_vectors(df, key, vector).withColumn("width", F.size("vector"))
    chosen = df.filter(is_query).select(F.col(key).cast("long").alias("id"))
    result = df.sparkSession.createDataFrame([], "query long, id long, score double")
    for (width,) in sorted(map(tuple, own.select("width").distinct().collect())):
        vectors = checkpointed(own.filter(F.col("width") == width).select("id", "vector"))
        graph = neighbour_graph(vectors, width)
        graph = checkpointed(_both_ways(graph, 30).groupBy("id").agg(F.collect_list("other").alias("others")))
        queries = checkpointed(vectors.join(chosen, "id", "left_semi"))
        blocks = 1 + queries.count() // QUERY_BLOCK
        for block in range(blocks):
            part = queries.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
            result = result.unionByName(_completed(_walk(part, graph, vectors, beam), part, vectors, k))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return result.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        F.col("query").alias("query_id"), "rank", F.col("id").alias(key), "score")
