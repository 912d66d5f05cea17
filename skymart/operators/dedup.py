"""Keep one whole row per key.

``keep_first`` is ``row_number() = 1`` over a total order. Spark plans it with a partial ``WindowGroupLimit``
before the shuffle, so every map task already keeps only its best row per key; a key that holds a third of
all rows is reduced map-side and never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__keep_first_rank"


def keep_first(df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column]) -> DataFrame:
    """One row per distinct ``keys`` value (NULLs group together): the first row in ``order``.

    The winner is a whole row; fields of different rows are never merged. ``order`` should be total
    (end it with a unique column) so the result does not depend on partitioning.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def asc_last(c: Column | str) -> Column:
    """Ascending with NULLs last, as most warehouses sort."""
    c = F.col(c) if isinstance(c, str) else c
    return c.asc_nulls_last()


def newest_first_key(ts: Column | str, tie: Column | str) -> Column:
    """An ordering key whose minimum is the newest ``ts``, ties going to the smallest ``tie``.

    Used with ``min_by`` so a latest-snapshot choice is an ordinary aggregate: it combines map-side and a
    key holding a large share of the rows is reduced before the shuffle.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    tie = F.col(tie) if isinstance(tie, str) else tie
    return F.struct((-F.unix_micros(ts)).alias("newest"), tie.alias("tie"))
