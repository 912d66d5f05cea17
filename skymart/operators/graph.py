"""Iterative graph algorithms over edge DataFrames.

Each iteration is a join and an aggregate over the edge list, so the work is spread over the cluster and
no node or edge list is collected. Lineage is cut every few iterations with ``DataFrame.checkpoint`` into the
session's shared checkpoint folder, so long iterations neither grow the plan nor replay from the start after
an executor loss. Convergence is checked with one small aggregate per iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart import session

CHECKPOINT_EVERY = 5


def _cut(df: DataFrame, iteration: int) -> DataFrame:
    if iteration % CHECKPOINT_EVERY == 0:
        session.checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component (undirected).

    ``nodes`` has a ``node`` column and ``edges`` has ``src`` and ``dst``. Returns (node, component).

    In each step every node takes the smallest label among its neighbours and passes it on to the node that its own label
    names, and then takes the label of the node that its new label names. So whole groups join at once, and a long chain
    needs few steps. A star is done after the first one.

    Labels are stored as tables between steps. A checkpoint would keep Spark's size estimate of the joins behind it, which
    the next step's joins multiply, so the driver would handle numbers with three times as many digits after every step.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = session.stored(both.filter(F.col("src") != F.col("dst")).distinct())
    labels = session.stored(links.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("component"))
                            .select("node", F.least("node", "component").alias("component")))
    changed = True
    while changed:
        offers = links.join(labels.withColumnRenamed("node", "dst"), "dst").groupBy(F.col("src").alias("node")).agg(
            F.min("component").alias("offer"))
        told = labels.join(offers, "node").select(F.explode(F.array(
            F.struct("node", "component", F.least("component", "offer").alias("label")),
            F.struct(F.col("component").alias("node"), F.lit(None).alias("component"), F.col("offer").alias("label")))).alias("told"))
        nearer = told.select("told.*").groupBy("node").agg(F.min("component").alias("component"), F.min("label").alias("label"))
        jumps = labels.select(F.col("node").alias("label"), F.col("component").alias("jump"))
        updated = session.stored(nearer.join(jumps, "label", "left").select(
            "node", F.least("label", "jump").alias("label"), (F.least("label", "jump") < F.col("component")).alias("changed")))
        changed = not updated.filter("changed").isEmpty()
        labels = updated.select("node", F.col("label").alias("component"))
    return nodes.select("node").distinct().join(labels, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))


DANGLING = "\u0000dangling"


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
             check_every: int = 10) -> DataFrame:
    """Stationary PageRank of a weighted directed graph; returns (node, rank), ranks summing to 1.

    ``edges`` has ``src``, ``dst`` and ``weight``. Each node passes ``damping`` of its rank to its successors
    in proportion to edge weight; nodes without out-edges spread theirs evenly; every node also receives
    ``(1 - damping) / N``.

    One iteration reads the previous ranks once: each node emits its shares to its successors (or, when it
    has none, its whole rank to a dangling marker) plus a zero share to itself so it is never lost, the
    shares are summed per node, and a window over the per-node sums spreads the dangling mass. Iterations
    are planned in blocks of ``check_every``; after each block the ranks are checkpointed and the largest
    move of the block's last step is compared with ``tolerance``.
    """
    spark = nodes.sparkSession
    session.checkpoint_dir(spark)
    all_nodes = nodes.select("node").distinct()
    size = all_nodes.count()
    out = edges.groupBy("src").agg(F.sum("weight").alias("total"),
                                   F.collect_list(F.struct("dst", "weight")).alias("edges"))
    shares = out.select(F.col("src").alias("node"), F.transform(
        "edges", lambda e: F.struct(e["dst"].alias("dst"), (e["weight"] / F.col("total")).alias("share"))
    ).alias("out")).checkpoint(eager=True)
    ranks = all_nodes.select("node", F.lit(1.0 / size).alias("rank"),
                             F.lit(None).cast("double").alias("moved")).checkpoint(eager=True)
    for i in count(1):
        joined = ranks.join(shares, "node", "left")
        give = F.when(F.col("out").isNull(), F.array(F.struct(
            F.lit(DANGLING).alias("dst"), F.col("rank").alias("give"), F.lit(None).cast("double").alias("old")))
        ).otherwise(F.transform("out", lambda e: F.struct(
            e["dst"].alias("dst"), (e["share"] * F.col("rank")).alias("give"), F.lit(None).cast("double").alias("old"))))
        keep = F.array(F.struct(F.col("node").alias("dst"), F.lit(0.0).alias("give"), F.col("rank").alias("old")))
        summed = (joined.select(F.explode(F.concat(keep, give)).alias("e"))
                  .groupBy(F.col("e.dst").alias("node"))
                  .agg(F.sum("e.give").alias("flow"), F.max("e.old").alias("old")))
        dangling = F.coalesce(F.sum(F.when(F.col("node") == DANGLING, F.col("flow"))).over(Window.partitionBy()),
                              F.lit(0.0))
        new = (1 - damping) / size + damping * (F.col("flow") + dangling / size)
        ranks = (summed.withColumn("rank", new).filter(F.col("node") != DANGLING)
                 .select("node", "rank", F.abs(F.col("rank") - F.col("old")).alias("moved")))
        if i % check_every == 0:
            ranks = ranks.checkpoint(eager=True)
            if ranks.agg(F.max("moved")).first()[0] <= tolerance:
                break
    return ranks.select("node", "rank")


def bfs_levels(edges: DataFrame, origin: DataFrame) -> DataFrame:
    """Fewest edges from the origin to every reachable node: (node, level); the origin has level 0.

    ``origin`` is a one-row DataFrame with a ``node`` column; ``edges`` has ``src`` and ``dst``.
    """
    session.checkpoint_dir(edges.sparkSession)
    links = edges.select("src", "dst").distinct().checkpoint(eager=True)
    visited = origin.select("node", F.lit(0).alias("level")).checkpoint(eager=True)
    frontier = visited
    for i in count(1):
        reached = frontier.join(links, frontier["node"] == links["src"]).select(F.col("dst").alias("node")).distinct()
        new = reached.join(visited, "node", "left_anti").select("node", F.lit(i).alias("level"))
        session.checkpoint_dir(new.sparkSession)
        new = new.checkpoint(eager=True)
        if new.isEmpty():
            break
        visited = _cut(visited.unionByName(new), i)
        frontier = new
    return visited
