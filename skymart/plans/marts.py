"""Dimensional marts: four dimensions, a calendar and the flight fact, and the job that rebuilds them.

Every dimension key is the MD5 of a natural code, so keys are stable across rebuilds. The fact keeps one
listing per flight date, flight code and route and resolves its dimension keys by left lookups, which keep
every fact row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions import calendar, keys
from skymart.operators.dedup import asc_last, keep_first
from skymart.operators.lookup import BROADCAST_MAX_ROWS, lookup
from skymart.plans import staging

CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_DAYS = 1096

DIM_AIRPORT_COLUMNS = ["airport_key", "airport_iata", "airport_icao", "airport_name", "timezone", "updated_at"]
DIM_AIRLINE_COLUMNS = ["airline_key", "airline_iata", "airline_icao", "airline_name", "updated_at"]
DIM_AIRCRAFT_COLUMNS = ["aircraft_key", "aircraft_icao24", "aircraft_registration", "aircraft_type_iata",
                        "aircraft_type_icao", "updated_at"]
DIM_DATE_COLUMNS = ["date_key", "full_date", "year", "quarter", "month_number", "month_name", "week_of_year",
                    "day_of_month", "day_of_week_number", "day_of_week_name", "is_weekend", "season"]
FACT_COLUMNS = [
    "flight_key", "date_key", "departure_airport_key", "arrival_airport_key", "airline_key", "aircraft_key",
    "flight_number", "flight_iata", "flight_icao", "flight_status", "is_codeshare", "codeshare_airline_name",
    "codeshare_flight_number",
    "departure_scheduled", "departure_estimated", "departure_actual", "departure_delay_minutes",
    "departure_terminal", "departure_gate",
    "arrival_scheduled", "arrival_estimated", "arrival_actual", "arrival_delay_minutes", "arrival_terminal",
    "arrival_gate",
    "raw_id", "batch_id", "ingestion_timestamp", "updated_at",
]
# What the fact takes from staging: its copied columns, and the codes of its grain and lookups.
FACT_SOURCES = ["flight_date", "departure_airport_iata", "arrival_airport_iata", "airline_iata", "airline_icao", "aircraft_icao24",
                *FACT_COLUMNS[FACT_COLUMNS.index("flight_number"):-1]]
MARTS = ["dim_airport", "dim_airline", "dim_aircraft", "dim_date", "fact_flight"]


def _stamp(as_of: Column | None) -> Column:
    return as_of if as_of is not None else F.current_timestamp()


def dim_airport(stg_airports: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Airports with a hashed key and a zone cleaned of bare offsets ('+8', '-5'); other text passes."""
    tz = F.col("timezone")
    return stg_airports.select(
        keys.hashed_key(keys.natural_key(F.col("airport_iata"), F.col("airport_icao"))).alias("airport_key"),
        "airport_iata", "airport_icao", "airport_name",
        F.when(~(tz.startswith("+") | tz.startswith("-")), tz).alias("timezone"),
        _stamp(as_of).alias("updated_at"),
    )


def dim_airline(stg_airlines: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Airlines keyed on the hash of IATA else ICAO, codes as staged (case variants stay apart)."""
    return stg_airlines.select(
        keys.hashed_key(keys.natural_key(F.col("airline_iata"), F.col("airline_icao"))).alias("airline_key"),
        "airline_iata", "airline_icao", "airline_name", _stamp(as_of).alias("updated_at"),
    )


def dim_aircraft(stg_aircraft: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Aircraft keyed on the hash of the transponder code."""
    return stg_aircraft.select(
        keys.hashed_key(F.col("aircraft_icao24")).alias("aircraft_key"),
        "aircraft_icao24", "aircraft_registration", "aircraft_type_iata", "aircraft_type_icao",
        _stamp(as_of).alias("updated_at"),
    )


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per day from ``start`` for ``days`` days, with twelve calendar attributes, in date order."""
    d = F.col("full_date")
    spine = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))
    return spine.select(
        calendar.date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMM").alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        calendar.weekday_number(d).alias("day_of_week_number"),
        F.date_format(d, "EEE").alias("day_of_week_name"),
        calendar.is_weekend(d).alias("is_weekend"),
        calendar.season(d).alias("season"),
    ).orderBy("full_date")


def fact_grain(stg: DataFrame) -> DataFrame:
    """Listings with a date and both airports, one per flight date, flight code and route.

    The kept listing is the operator's own (no codeshare key) before marketing ones, then the smallest
    marketing IATA code, the newest snapshot and the smallest row id.
    """
    eligible = stg.dropna(how="any", subset=["flight_date", "departure_airport_iata", "arrival_airport_iata"])
    return keep_first(
        eligible,
        ["flight_date", keys.flight_code(F.col("flight_icao"), F.col("flight_iata")), "departure_airport_iata",
         "arrival_airport_iata"],
        [F.col("is_codeshare").asc(), asc_last("airline_iata"), F.col("ingestion_timestamp").desc(),
         F.col("raw_id").asc()],
    )


def fact_flight(stg: DataFrame, dim_airport_df: DataFrame, dim_airline_df: DataFrame,
                dim_aircraft_df: DataFrame, as_of: Column | None = None,
                broadcast: dict[str, bool] | None = None) -> DataFrame:
    """The flight fact: hashed keys and four left lookups; a failed lookup leaves a NULL key.

    Lookups spread rows by all their columns, so columns that the fact has no use for are dropped before its one shuffle.
    """
    broadcast = broadcast or {}
    kept = fact_grain(stg.select(*FACT_SOURCES))
    code = keys.flight_code(F.col("flight_icao"), F.col("flight_iata"))
    kept = kept.withColumn("flight_key", keys.composite_key(
        F.col("flight_date"), code, F.col("departure_airport_iata"), F.col("arrival_airport_iata"))
    ).withColumn("date_key", calendar.date_key(F.col("flight_date")))
    for side in ("departure", "arrival"):
        kept = lookup(kept, F.col(f"{side}_airport_iata"), dim_airport_df, F.col("airport_iata"),
                      F.col("airport_key"), f"{side}_airport_key", broadcast.get("dim_airport"))
    kept = lookup(kept, F.coalesce("airline_iata", "airline_icao"), dim_airline_df,
                  F.coalesce("airline_iata", "airline_icao"), F.col("airline_key"), "airline_key",
                  broadcast.get("dim_airline"))
    kept = lookup(kept, F.col("aircraft_icao24"), dim_aircraft_df, F.col("aircraft_icao24"),
                  F.col("aircraft_key"), "aircraft_key", broadcast.get("dim_aircraft"))
    return kept.withColumn("updated_at", _stamp(as_of)).select(*FACT_COLUMNS)


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Rewrite a table in full and return a reader of what was written."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


class StarSchema:
    """The written star schema of one build: staging table, dimensions, calendar and fact."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")

    def path(self, name: str) -> str:
        layer = "staging" if name.startswith("stg_") else "marts"
        return f"{self.out_dir}/{layer}/{name}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def build_star_schema(raw: DataFrame, out_dir: str, as_of: Column | None = None) -> tuple[StarSchema, DataFrame]:
    """Flatten the feed, write it as the staging table, and build the marts from that.

    Each record is parsed once per build. Returns the schema handle and a report of rows written per mart.
    """
    star = StarSchema(raw.sparkSession, out_dir)
    flat = publish_table(staging.flatten(raw, keep_extras=True), star.path("stg_flights"))
    return star, build_marts(flat, star, as_of)


def build_marts(flat: DataFrame, star: StarSchema, as_of: Column | None = None, calendar_start: dt.date = CALENDAR_START,
                calendar_days: int = CALENDAR_DAYS) -> DataFrame:
    """Publish the staging relations of a stored flattened feed, then rebuild the four dimensions and the fact in full.

    Staging relations are published as views. Dimensions are written before the fact, and the fact resolves its keys
    against the written dimensions, broadcasting each only if its row count is within ``BROADCAST_MAX_ROWS``. Returns a
    report of rows written per mart.
    """
    spark = star.spark
    stamp = as_of if as_of is not None else F.lit(dt.datetime.now(dt.timezone.utc))
    stg = staging.publish_view(flat.select(*staging.STG_FLIGHT_COLUMNS), "stg_flights")
    staging.publish_view(staging.stg_airports(stg), "stg_airports")
    staging.publish_view(staging.stg_airlines(stg), "stg_airlines")
    staging.publish_view(staging.stg_aircraft(stg), "stg_aircraft")

    counts: dict[str, int] = {}
    written: dict[str, DataFrame] = {}
    dims = {
        "dim_airport": dim_airport(spark.table("stg_airports"), stamp),
        "dim_airline": dim_airline(spark.table("stg_airlines"), stamp),
        "dim_aircraft": dim_aircraft(spark.table("stg_aircraft"), stamp),
        "dim_date": dim_date(spark, calendar_start, calendar_days),
    }
    for name, df in dims.items():
        written[name] = publish_table(df, star.path(name))
        counts[name] = written[name].count()
    broadcast = {name: counts[name] <= BROADCAST_MAX_ROWS for name in dims}
    fact = fact_flight(stg, written["dim_airport"], written["dim_airline"], written["dim_aircraft"], stamp,
                       broadcast)
    written["fact_flight"] = publish_table(fact, star.path("fact_flight"))
    counts["fact_flight"] = written["fact_flight"].count()
    return spark.createDataFrame([(name, counts[name]) for name in MARTS], "table_name string, row_count bigint")
