"""Embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor empty nor zero and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) of the rows with a usable vector."""
    return df.filter(usable(F.col(vector))).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))


def element_type(df: DataFrame, column: str = "vector") -> type:
    """The numpy type that holds the vectors exactly."""
    return np.float32 if df.schema[column].dataType.elementType.simpleString() == "float" else np.float64


def random_rows(seed: int, count: int, width: int) -> np.ndarray:
    return np.random.default_rng([seed, width]).standard_normal((count, width))
