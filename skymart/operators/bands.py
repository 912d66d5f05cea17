"""Band joins: pairs of rows with equal keys whose times lie within a bounded distance.

Times are cut into buckets as wide as the band, and each row on one side is matched against its own bucket
and the following ones, so the join is an equi-join on (keys, bucket) that never compares rows further apart
than a few buckets. A busy key (a hub airport's gate) is split by bucket into many small join groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bucket_of(ts: Column, width_seconds: int) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(width_seconds)).cast("long")


def band_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str, right_ts: str,
              min_seconds: int, max_seconds: int, width_seconds: int) -> DataFrame:
    """Pairs with equal ``keys`` and ``min_seconds <= right_ts - left_ts <= max_seconds``.

    Both sides must already carry distinct column names apart from ``keys``.
    """
    # A right time in [t + min, t + max] falls in buckets floor(min / w) .. floor(max / w) + 1 after t's own.
    lo, hi = min_seconds // width_seconds, max_seconds // width_seconds + 1
    own = bucket_of(F.col(left_ts), width_seconds)
    l_side = left.withColumn("__bucket", F.explode(F.array(*[own + F.lit(k) for k in range(lo, hi + 1)])))
    r_side = right.withColumn("__bucket", bucket_of(F.col(right_ts), width_seconds))
    joined = l_side.join(r_side, [*keys, "__bucket"], "inner").drop("__bucket")
    gap = F.unix_micros(F.col(right_ts)) - F.unix_micros(F.col(left_ts))
    return joined.filter((gap >= F.lit(min_seconds * 1_000_000)) & (gap <= F.lit(max_seconds * 1_000_000)))
