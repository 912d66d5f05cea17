"""Words of a text, their hashes, and hashes of runs of words, as numpy arrays inside Spark tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
Hashes are 64 bits wide and the same on every machine, so equal runs of words get equal codes everywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    """The words of a text; ``lower`` folds the letters A-Z only. A null text has none."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    return (raw.lower() if lower else raw).split()


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(codes: np.ndarray) -> np.ndarray:
    """Scramble codes so that every bit of the result depends on every bit of the input."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def run_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """A code for each run of ``width`` consecutive words; empty if there are fewer words.

    Runs are differences of one running polynomial sum, so the cost does not depend on the width.
    """
    if len(codes) < width:
        return np.empty(0, np.uint64)
    powers = np.full(len(codes) + 1, _BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[:-1], dtype=np.uint64, out=sums[1:])
    inverse = np.full(len(codes) - width + 1, pow(_BASE, -1, _MASK + 1), np.uint64)
    inverse[0] = 1
    return mix((sums[width:] - sums[:-width]) * np.cumprod(inverse, dtype=np.uint64))


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct codes of the text's ``width``-word shingles, letters A-Z folded.

    A text with fewer words has one shingle, its whole sequence; a text without words has none.
    """
    codes = word_codes(words_of(text, lower=True))
    return np.unique(run_codes(codes, min(width, len(codes)))) if len(codes) else codes


def small_batches(batches: Iterator[pa.RecordBatch], most: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most``, so that a task unpacks few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, most):
            yield batch.slice(start, most)


def map_rows(df: DataFrame, make: Callable[[], Callable[..., tuple | None]], schema: str) -> DataFrame:
    """Apply a Python function to every row and return its tuples as rows of ``schema``.

    ``make`` runs once per task and returns the function, which gets the row's values and may return None for
    no row. Rows travel as Arrow batches.
    """
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in small_batches(batches):
            rows = [row for row in map(apply, *(column.to_pylist() for column in batch.columns)) if row is not None]
            if rows:
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)], schema=fields)

    return df.mapInArrow(run, schema)
