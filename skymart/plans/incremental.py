"""Refreshing the flight fact for the flight dates a landing touched, instead of rebuilding it.

The flattened feed (staging) and the fact are both stored partitioned by the flight date key. Fact rows of
one flight date depend only on staged rows of that date (the grain includes the date), and every dimension
key is the hash of a code that the same staged rows put into the dimension, so recomputing a date from its
own staged rows gives exactly the rows a full rebuild would give.

A landing replaces whole batches. Its affected dates are the dates of the staged rows of the replaced batches
(found by scanning two plain columns of the staging table, no JSON) and of the new records (the only records
parsed). Only those dates' partitions of staging and fact are rewritten; a date left with no rows gets one
marker row (key NULL) that readers drop, because an overwrite with no rows would leave the old partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions import calendar
from skymart.plans import marts, staging

DATE_KEY = "date_key"
BATCH = ["source_endpoint", "batch_id"]
INCREMENTAL_COLUMNS = ["flight_key", "date_key", "departure_airport_key", "arrival_airport_key", "airline_key",
                       "aircraft_key", "flight_status", "departure_delay_minutes", "arrival_delay_minutes", "raw_id",
                       "batch_id", "updated_at"]


def fact_for(stg: DataFrame, as_of: Column) -> DataFrame:
    """The fact rows of ``stg``, with dimensions built from the same staged rows."""
    return marts.fact_flight(stg, marts.dim_airport(staging.stg_airports(stg), as_of),
                             marts.dim_airline(staging.stg_airlines(stg), as_of),
                             marts.dim_aircraft(staging.stg_aircraft(stg), as_of), as_of)


def _with_date_key(df: DataFrame) -> DataFrame:
    return df.withColumn(DATE_KEY, calendar.date_key(F.col("flight_date")))


def _write_by_date(df: DataFrame, path: str, dynamic: bool) -> None:
    writer = df.hint("rebalance", DATE_KEY).write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(DATE_KEY).parquet(path)


def _markers(dates: DataFrame, like: DataFrame, key: str) -> DataFrame:
    """One row per date whose columns are NULL except the date key; ``key`` NULL marks it for readers."""
    return dates.select(*[F.col(DATE_KEY) if c == DATE_KEY else F.lit(None).cast(like.schema[c].dataType).alias(c)
                          for c in like.columns])


def write_staging(raw: DataFrame, path: str) -> None:
    """Flatten the whole raw table into a staging table partitioned by flight date key."""
    _write_by_date(_with_date_key(staging.flatten(raw, keep_extras=True)), path, dynamic=False)


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).filter(F.col("raw_id").isNotNull())


def write_fact(stg: DataFrame, path: str, as_of: Column) -> None:
    _write_by_date(fact_for(stg.drop(DATE_KEY), as_of), path, dynamic=False)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).filter(F.col("flight_key").isNotNull())


def affected_dates(stg: DataFrame, touched_batches: DataFrame, new_staged: DataFrame) -> DataFrame:
    """Date keys of the staged rows of the replaced batches and of the new rows (NULL included)."""
    removed = stg.select(*BATCH, DATE_KEY).join(touched_batches.select(*BATCH), BATCH, "left_semi")
    return removed.select(DATE_KEY).unionByName(new_staged.select(DATE_KEY)).distinct()


def on_dates(dates: DataFrame) -> Column:
    """Whether a row's date key, which may be NULL, is among ``dates``.

    There are at most as many keys as calendar days, so they become literals that prune partitions.
    """
    keys = [row[0] for row in dates.select(DATE_KEY).collect()]
    known = F.coalesce(F.col(DATE_KEY).isin([k for k in keys if k is not None]), F.lit(False))
    return known | F.col(DATE_KEY).isNull() if None in keys else known


def refresh(spark: SparkSession, staging_path: str, fact_path: str, touched_batches: DataFrame, new_rows: DataFrame,
            dates_path: str, as_of: Column) -> None:
    """Apply a landing to staging and fact: rewrite only the partitions of the affected dates."""
    new_staged = _with_date_key(staging.flatten(new_rows, keep_extras=True))
    stg = read_staging(spark, staging_path)
    affected_dates(stg, touched_batches, new_staged).write.mode("overwrite").parquet(dates_path)
    dates = spark.read.parquet(dates_path)
    keyed_dates = dates.filter(F.col(DATE_KEY).isNotNull())
    touched = on_dates(dates)

    kept = stg.filter(touched).join(touched_batches.select(*BATCH), BATCH, "left_anti")
    content = kept.unionByName(new_staged.select(*stg.columns))
    _write_by_date(content.unionByName(_markers(dates, stg, "raw_id")), staging_path, dynamic=True)

    fresh = fact_for(read_staging(spark, staging_path).filter(touched & F.col(DATE_KEY).isNotNull()).drop(DATE_KEY), as_of)
    _write_by_date(fresh.unionByName(_markers(keyed_dates, fresh, "flight_key")), fact_path, dynamic=True)
