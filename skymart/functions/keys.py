"""Surrogate and composite keys.

Keys are MD5 hashes of natural codes, so they are stable across rebuilds and any table can compute a key
without a lookup.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def natural_key(*codes: Column) -> Column:
    """The first non-null code."""
    return F.coalesce(*codes)


def hashed_key(text: Column) -> Column:
    """Lowercase hex MD5 of the UTF-8 text; NULL stays NULL."""
    return F.md5(text.cast("string"))


def composite_key(*parts: Column) -> Column:
    """MD5 of the parts as text joined by '|', each NULL part written as ''.

    Parts are coalesced one by one because ``concat_ws`` would drop NULLs and shift the remaining parts.
    """
    return F.md5(F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]))


def flight_code(icao: Column, iata: Column) -> Column:
    """A listing's flight code: ICAO when present, else IATA."""
    return F.coalesce(icao, iata)


def upper_code(c: Column) -> Column:
    return F.upper(c)
