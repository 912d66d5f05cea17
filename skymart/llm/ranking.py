"""Consecutive numbers for rows in a given order, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.session import checkpointed, stored

#: Up to this many counts, one for every group in a partition, are sent to every task.
BROADCAST_COUNTS = 100_000


def numbered(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """The rows with ``position``, their number from 0 within ``group`` in the given order, and ``n``, the group's size.

    Rows are sorted across partitions, so a group may fill many of them; each partition's share of a group then starts
    where the shares before it end. Rows that tie get different numbers. ``group`` must not hold nulls. ``rows`` is read
    more than once and should be a table or a checkpoint.
    """
    by = [F.col(group), *order, F.col("__tie")]
    placed = stored(rows.withColumn("__tie", F.monotonically_increasing_id()).repartitionByRange(*by).sortWithinPartitions(*by)
                    .drop("__tie").withColumn("__row", F.monotonically_increasing_id()))
    placed = placed.withColumn("__part", F.shiftright("__row", 33))
    shares = placed.groupBy(group, "__part").agg(F.min("__row").alias("__first"), F.count("*").alias("__count"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = checkpointed(shares.select(group, "__part", (F.coalesce(F.sum("__count").over(earlier), F.lit(0)) - F.col("__first")).alias("__shift"),
                                        F.sum("__count").over(whole).alias("n")))
    if starts.count() <= BROADCAST_COUNTS:
        starts = F.broadcast(starts)
    return placed.join(starts, [group, "__part"]).select(*rows.columns, (F.col("__row") + F.col("__shift")).alias("position"), "n")
