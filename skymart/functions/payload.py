"""Typed access to the semi-structured flight record.

A record is parsed once into a ``VariantType`` value, and one pass over that value reads the text at every modelled path,
so 37 paths cost neither a parse nor a search from the root each. Reads are lenient: a missing path, a JSON null or a
value that does not convert gives NULL instead of failing the job, and ``quarantine`` reports such values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An ISO calendar date, nothing more; Spark's date cast alone would also accept "2026" or "2026-03".
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# An ISO local time with a UTC offset (or Z), as the feed sends scheduled, estimated and actual times.
ISO_OFFSET_TIME_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
                           r"(Z|[+-][0-9]{2}:?[0-9]{2})$")
# A whole or decimal number as JSON or text writes it, however large.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# The marketing airline name the feed sends when it has none.
EMPTY_NAME_SENTINEL = "empty"

SIDES = ("departure", "arrival")

# Staged column, JSON path and kind for every modelled path, in staged column order.
# Kinds: text, date, minutes (whole minutes, half away from zero), instant (UTC instant of an offset time).
SIDE_FIELDS = [
    ("airport_name", "airport", "text"),
    ("airport_iata", "iata", "text"),
    ("airport_icao", "icao", "text"),
    ("timezone", "timezone", "text"),
    ("terminal", "terminal", "text"),
    ("gate", "gate", "text"),
    ("delay_minutes", "delay", "minutes"),
    ("scheduled", "scheduled", "instant"),
    ("estimated", "estimated", "instant"),
    ("actual", "actual", "instant"),
]

PAYLOAD_FIELDS = (
    [("flight_date", "$.flight_date", "date"), ("flight_status", "$.flight_status", "text")]
    + [(f"{side}_{name}", f"$.{side}.{key}", kind) for side in SIDES for name, key, kind in SIDE_FIELDS]
    + [
        ("airline_name", "$.airline.name", "text"),
        ("airline_iata", "$.airline.iata", "text"),
        ("airline_icao", "$.airline.icao", "text"),
        ("flight_number", "$.flight.number", "text"),
        ("flight_iata", "$.flight.iata", "text"),
        ("flight_icao", "$.flight.icao", "text"),
        ("codeshare_airline_name", "$.flight.codeshared.airline_name", "text"),
        ("codeshare_airline_iata", "$.flight.codeshared.airline_iata", "text"),
        ("codeshare_airline_icao", "$.flight.codeshared.airline_icao", "text"),
        ("codeshare_flight_number", "$.flight.codeshared.flight_number", "text"),
        ("aircraft_registration", "$.aircraft.registration", "text"),
        ("aircraft_icao24", "$.aircraft.icao24", "text"),
        ("aircraft_type_iata", "$.aircraft.iata", "text"),
        ("aircraft_type_icao", "$.aircraft.icao", "text"),
    ]
)

CODESHARE_PATH = "$.flight.codeshared"

# Every path the staging model reads, including the codeshare object itself.
MODELLED_PATHS = [path[2:] for _, path, _ in PAYLOAD_FIELDS] + [CODESHARE_PATH[2:]]


VARIANT = "__payload"
RECORD = "__record"

_SIDE_TYPE = f"struct<{', '.join(f'{key} string' for _, key, _ in SIDE_FIELDS)}>"
# Every modelled path as text, nested as in the record. The codeshare stays a variant, which tells JSON null from no key.
RECORD_TYPE = (f"struct<flight_date string, flight_status string, departure {_SIDE_TYPE}, arrival {_SIDE_TYPE}, "
               "airline struct<name string, iata string, icao string>, "
               "flight struct<number string, iata string, icao string, codeshared variant>, "
               "aircraft struct<registration string, icao24 string, iata string, icao string>>")


def parse(text: Column) -> Column:
    """Parse JSON text into a variant; text that is not valid JSON gives NULL."""
    return F.try_parse_json(text)


def with_variant(raw: DataFrame, text: str = "raw_payload") -> DataFrame:
    """Add the parsed payload as a column of its own.

    Paths are then read from that column. Writing the parse inline in every path expression would leave
    parses inside conditional branches, which whole-stage code generation does not share, so a record could
    be parsed once per rule instead of once.
    """
    return raw.withColumn(VARIANT, parse(F.col(text)))


def with_record(raw: DataFrame, text: str = "raw_payload") -> DataFrame:
    """Add the payload's modelled texts as one struct column of its own, ``RECORD``, for ``recorded_text`` to read."""
    return with_variant(raw, text).withColumn(RECORD, F.try_variant_get(F.col(VARIANT), "$", RECORD_TYPE)).drop(VARIANT)


def recorded_text(path: str) -> Column:
    """What ``text_at`` gives for a modelled path, from the ``RECORD`` column."""
    if path.startswith(f"{CODESHARE_PATH}."):
        return text_at(recorded_codeshare(), path.replace(CODESHARE_PATH, "$"))
    return F.col(path.replace("$", RECORD))


def recorded_codeshare() -> Column:
    """The codeshare of the ``RECORD`` column as a variant; NULL if the record has no such key."""
    return F.col(CODESHARE_PATH.replace("$", RECORD))


def text_at(v: Column, path: str) -> Column:
    """The value at ``path`` as text, byte for byte for JSON strings."""
    return F.try_variant_get(v, path, "string")


def to_date(text: Column) -> Column:
    """An ISO date; impossible dates such as 2026-02-30 and partial dates give NULL."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def to_minutes(text: Column) -> Column:
    """A number or numeric text rounded half away from zero to whole minutes; NULL for anything else, and for
    numbers that no long holds."""
    return text.try_cast("decimal(38,0)").try_cast("long")


def to_instant(text: Column) -> Column:
    """An ISO local time with UTC offset, as the UTC instant it names; NULL for any other value."""
    return F.when(text.rlike(ISO_OFFSET_TIME_PATTERN), text.try_cast("timestamp"))


def minutes_at(v: Column, path: str) -> Column:
    return to_minutes(text_at(v, path))


def instant_at(v: Column, path: str) -> Column:
    return to_instant(text_at(v, path))


_CONVERSIONS = {"text": lambda text: text, "date": to_date, "minutes": to_minutes, "instant": to_instant}


def is_object_at(v: Column, path: str) -> Column:
    """True when the path holds a JSON object (not JSON null, not a scalar); never NULL."""
    return F.coalesce(F.try_variant_get(v, path, "map<string,variant>").isNotNull(), F.lit(False))


def flattened_names() -> list[str]:
    """Names of ``flattened_columns`` in order."""
    names = []
    for name, _, _ in PAYLOAD_FIELDS:
        names.append(name)
        if name == "codeshare_flight_number":
            names.append("is_codeshare")
    return names


def flattened_columns() -> list[Column]:
    """The 37 typed payload columns plus ``is_codeshare``, in staged order, read from the ``RECORD`` column.

    ``is_codeshare`` is true when the key exists, even holding JSON null.
    """
    cols = []
    for name, path, kind in PAYLOAD_FIELDS:
        c = _CONVERSIONS[kind](recorded_text(path))
        if name == "airline_name":
            c = F.nullif(c, F.lit(EMPTY_NAME_SENTINEL))
        cols.append(c.alias(name))
        if name == "codeshare_flight_number":
            cols.append(recorded_codeshare().isNotNull().alias("is_codeshare"))
    return cols
