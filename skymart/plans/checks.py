"""The declared assertions on the marts and the test job that runs all of them.

Seventeen assertions: unique and not-null keys of the five marts, not-null airport keys of the fact and the
airport code of its dimension, the fact's date keys present in the calendar, accepted flight statuses, and
the fact grain (one row per date, flight code and route). Marts are only read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.operators import checks

# Flight statuses the feed defines.
ACCEPTED_STATUSES = ["scheduled", "active", "landed", "cancelled", "incident", "diverted"]

UNIQUE_COLUMNS = [("fact_flight", "flight_key"), ("dim_date", "date_key"), ("dim_airport", "airport_key"),
                  ("dim_airline", "airline_key"), ("dim_aircraft", "aircraft_key")]
NOT_NULL_COLUMNS = [
    ("fact_flight", ["flight_key", "date_key", "departure_airport_key", "arrival_airport_key"]),
    ("dim_date", ["date_key"]),
    ("dim_airport", ["airport_key", "airport_iata"]),
    ("dim_airline", ["airline_key"]),
    ("dim_aircraft", ["aircraft_key"]),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique(marts: dict[str, DataFrame]) -> DataFrame:
    return _union([checks.unique_violations(marts[m], m, c) for m, c in UNIQUE_COLUMNS])


def not_null_counts(marts: dict[str, DataFrame]) -> DataFrame:
    return _union([checks.null_counts(marts[m], m, cols) for m, cols in NOT_NULL_COLUMNS])


def check_not_null(marts: dict[str, DataFrame]) -> DataFrame:
    return not_null_counts(marts).filter(F.col("violations") > 0)


def check_relationships(marts: dict[str, DataFrame]) -> DataFrame:
    return checks.orphan_keys(marts["fact_flight"], "date_key", marts["dim_date"], "date_key")


def check_accepted_values(marts: dict[str, DataFrame]) -> DataFrame:
    return checks.unaccepted_values(marts["fact_flight"], "flight_status", ACCEPTED_STATUSES)


def check_fact_grain(marts: dict[str, DataFrame]) -> DataFrame:
    fact = marts["fact_flight"]
    return checks.duplicate_groups(fact, [
        F.col("date_key"), F.coalesce("flight_icao", "flight_iata").alias("flight_identifier"),
        F.col("departure_airport_key"), F.col("arrival_airport_key")])


def check_suite(marts: dict[str, DataFrame]) -> DataFrame:
    """Seventeen rows (test_name, failures, passed)."""
    frames = []
    for model, column in UNIQUE_COLUMNS:
        frames.append(checks.count_rows(checks.unique_violations(marts[model], model, column),
                                        f"unique_{model}_{column}"))
    nulls = not_null_counts(marts).select(
        F.concat(F.lit("not_null_"), F.col("model"), F.lit("_"), F.col("column_name")).alias("test_name"),
        F.col("violations").cast("long").alias("failures"))
    frames.append(nulls)
    frames.append(checks.count_rows(check_relationships(marts), "relationships_fact_flight_date_key", "orphan_rows"))
    frames.append(checks.count_rows(check_accepted_values(marts), "accepted_values_fact_flight_flight_status"))
    frames.append(checks.count_rows(check_fact_grain(marts), "assert_no_codeshare_duplicates"))
    return _union(frames).withColumn("passed", F.col("failures") == 0)
