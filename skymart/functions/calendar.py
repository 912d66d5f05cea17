"""Calendar and label expressions, all in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season by month number: December to February is winter, and so on.
SEASONS = [("Winter", (12, 1, 2)), ("Spring", (3, 4, 5)), ("Summer", (6, 7, 8))]
OTHER_SEASON = "Autumn"


def date_key(d: Column) -> Column:
    """A date as the integer yyyyMMdd, e.g. 20260624."""
    return F.date_format(d, "yyyyMMdd").cast("int")


def batch_label(ts: Column) -> Column:
    """The hourly batch label of an instant, such as batch_20260624_12."""
    return F.date_format(ts, "'batch_'yyyyMMdd_HH")


def month_label(ts: Column) -> Column:
    """The yyyy-MM month of an instant or date."""
    return F.date_format(ts, "yyyy-MM")


def batch_hour(label: Column) -> Column:
    """The UTC hour a batch label names, as a timestamp; NULL for a malformed label."""
    return F.try_to_timestamp(F.regexp_extract(label, r"^batch_([0-9]{8}_[0-9]{2})$", 1), F.lit("yyyyMMdd_HH"))


def weekday_number(d: Column) -> Column:
    """Day of week with Sunday 0 through Saturday 6."""
    return F.dayofweek(d) - 1


def is_weekend(d: Column) -> Column:
    return F.dayofweek(d).isin(1, 7)


def season(d: Column) -> Column:
    m = F.month(d)
    expr = None
    for name, months in SEASONS:
        expr = F.when(m.isin(*months), F.lit(name)) if expr is None else expr.when(m.isin(*months), F.lit(name))
    return expr.otherwise(F.lit(OTHER_SEASON))


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded down (towards minus infinity)."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(micros / F.lit(60_000_000)).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` with fractions kept."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
