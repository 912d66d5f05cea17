"""Left lookups of dimension keys.

A lookup keeps every input row. A dimension whose row count is known to be within ``BROADCAST_MAX_ROWS``
(for example one just written and counted) is broadcast. Otherwise no hint is given and Spark decides at
run time: adaptive execution measures the dimension's shuffle output and turns the join into a broadcast
join only below ``spark.sql.adaptive.autoBroadcastJoinThreshold``, keeping the sort-merge join beyond it.
For that shuffled case, rows whose lookup code is NULL get a spread-out key that can never match, so a
mostly-NULL code (such as the aircraft transponder) does not pile up in one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many rows are broadcast to every task; beyond it they are shuffled.
BROADCAST_MAX_ROWS = 500_000
# Number of distinct never-matching keys that NULL lookup codes are spread over when shuffling.
NULL_SPREAD = 512


def lookup(df: DataFrame, code: Column, dim: DataFrame, dim_code: Column, value: Column, out: str,
           broadcast: bool | None = None) -> DataFrame:
    """Add ``out`` = ``value`` of the ``dim`` row whose ``dim_code`` equals ``code``; NULL when none does.

    ``dim_code`` must be unique in ``dim`` so the row count is kept. NULL never matches (plain equality).
    ``broadcast=True`` is for callers that know the dimension's row count is within the bound; otherwise the
    join strategy is left to adaptive execution.
    """
    k, dk = f"__{out}_code", f"__{out}_dim_code"
    right = dim.select(dim_code.alias(dk), value.alias(out)).filter(F.col(dk).isNotNull())
    if broadcast:
        left = df.withColumn(k, code)
        right = F.broadcast(right)
    else:
        spread = F.concat(F.lit("\u0000"), (F.abs(F.xxhash64(*[F.col(c) for c in df.columns])) % NULL_SPREAD)
                          .cast("string"))
        left = df.withColumn(k, F.coalesce(code.cast("string"), spread))
    return left.join(right, left[k] == right[dk], "left").drop(k, dk)
