"""Character spans found in texts, kept as arrays of structs, and their digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Start and end are code points, end exclusive; rank orders the kinds that start at the same place.
SPANS = "array<struct<start: long, rank: int, kind: string, end: long>>"


def joined(spans: Column) -> Column:
    """``kind:start:end`` of every span by start, then kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def none() -> Column:
    return F.array().cast(SPANS)
