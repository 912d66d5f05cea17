"""Declarative data-quality assertions. Each returns its violations as a DataFrame; empty means pass.

Counts are plain aggregates, so they combine map-side and never gather a table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_groups(df: DataFrame, keys: Sequence[Column], count_name: str = "duplicate_count") -> DataFrame:
    """Key combinations that occur more than once, with their row count. NULLs group together."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) > 1)


def unique_violations(df: DataFrame, model: str, column: str) -> DataFrame:
    """Non-null values of ``column`` that occur more than once: (model, column_name, value, occurrences)."""
    dups = duplicate_groups(df.filter(F.col(column).isNotNull()), [F.col(column).cast("string").alias("value")],
                            "occurrences")
    return dups.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), "value", "occurrences")


def null_counts(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: (model, column_name, violations), counting NULLs in one pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "violations").select(
        F.lit(model).alias("model"), "column_name", "violations")


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                count_name: str = "orphan_rows") -> DataFrame:
    """Non-null child key values with no equal parent key, with the child rows holding each."""
    parents = parent.select(F.col(parent_column).alias("__parent_key")).distinct()
    per_key = child.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return per_key.join(parents, per_key[column] == parents["__parent_key"], "left_anti")


def unaccepted_values(df: DataFrame, column: str, accepted: Sequence[str],
                      count_name: str = "occurrences") -> DataFrame:
    """Distinct non-null values outside ``accepted`` (exact comparison), with their row counts."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
            .groupBy(column).agg(F.count(F.lit(1)).alias(count_name)))


def count_rows(violations: DataFrame, test_name: str, rows_weight: str | None = None) -> DataFrame:
    """One row (test_name, failures): the number of violation rows, or the sum of ``rows_weight``."""
    failures = F.count(F.lit(1)) if rows_weight is None else F.coalesce(F.sum(rows_weight), F.lit(0))
    return violations.agg(failures.cast("long").alias("failures")).select(
        F.lit(test_name).alias("test_name"), "failures")
