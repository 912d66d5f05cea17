"""Approximate and sampling aggregates with stated error bounds, all mergeable map-side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, quantiles: Sequence[float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per key, each an observed value.

    Spark's percentile sketch keeps a bounded summary per group and merges summaries across tasks, so a key
    holding a large share of the rows costs no more memory than a small one.
    """
    sketch = F.percentile_approx(value, list(quantiles), accuracy)
    return df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), sketch.alias("q"))


def approx_distinct(df: DataFrame, keys: Sequence[str], value: Column, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ``value`` per key; exact for small counts."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias("approx_distinct"))


def heavy_hitters(df: DataFrame, keys: Sequence[str], support: float) -> DataFrame:
    """Key combinations holding more than ``support`` of all rows, with their row counts.

    The counts are exact (a per-key partial count merged across tasks), which meets any overcount bound; the
    key space of an aggregate such as routes is bounded by the network, not by the number of rows. The total
    is attached as a one-row broadcast side.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("est_rows")).withColumn("__one", F.lit(1))
    total = df.agg(F.count(F.lit(1)).alias("__total")).withColumn("__one", F.lit(1))
    return (counted.join(F.broadcast(total), "__one")
            .filter(F.col("est_rows") > F.col("__total") * F.lit(support)).drop("__one", "__total"))


def stratified_sample(df: DataFrame, strata: Sequence[str], unit: str, per_stratum: int, seed: int,
                      carry: Sequence[str] = ()) -> DataFrame:
    """Up to ``per_stratum`` distinct ``unit`` values per stratum, drawn uniformly without replacement.

    Every unit gets a seeded hash as its random key and each stratum keeps its smallest keys, which is a
    uniform draw without replacement. ``carry`` columns must be equal for equal units and ride along. The top-k window is trimmed map-side before the shuffle, so a stratum
    holding a large share of the rows never reaches one task whole; the same seed gives the same sample.
    """
    units = df.select(*strata, unit, *carry).dropDuplicates([*strata, unit])
    key = F.xxhash64(F.lit(seed), F.col(unit))
    w = Window.partitionBy(*strata).orderBy(key, F.col(unit))
    return units.withColumn("__draw", F.row_number().over(w)).filter(F.col("__draw") <= per_stratum).drop("__draw")
