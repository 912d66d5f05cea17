"""Live tables over the stream of landed records: status board, hourly airport movements, delay alerts.

The raw table's files are read as a stream; each micro-batch is flattened like the staging model and merged
into a keyed table (see ``keyed``), so the result after the whole stream equals the batch answer whatever the
file order or micro-batch split, and a restart from the checkpoint neither skips nor double-counts records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.functions import keys
from skymart.plans import history, staging
from skymart.sources.tables import RAW_COLUMNS
from skymart.streaming.keyed import KeyedTable
from skymart.streaming.sources import file_stream, run_to_end

RAW_STREAM_SCHEMA = ("raw_id string, source_endpoint string, batch_id string, pipeline_run_id string, "
                     "ingestion_timestamp timestamp, raw_payload string")
ALERT_DELAY_MINUTES = 60


def raw_record_stream(spark: SparkSession, directory: str, glob: str, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    return file_stream(spark, directory, glob, RAW_STREAM_SCHEMA, max_files_per_trigger).select(*RAW_COLUMNS)


# --- status board -------------------------------------------------------------------------------------------

def status_board_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, history.LISTING, "flight_date", history.board_from_snapshots)


def status_board_upsert(records: DataFrame, root: str) -> DataFrame:
    """Keep one row per listing with its newest snapshot; returns the table once the stream is consumed."""
    table = status_board_table(records.sparkSession, root)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        table.merge(history.listing_snapshots(staging.stg_flights(batch)), epoch_id)

    run_to_end(records.writeStream.foreachBatch(merge), f"{root}/_checkpoint")
    return table.read().select(*history.LISTING, *history.BOARD_FIELDS, "last_seen", "snapshots")


# --- hourly airport movements ------------------------------------------------------------------------------

MOVEMENT_KEY = ["departure_airport_iata", "window_start"]


def movement_rows(stg: DataFrame) -> DataFrame:
    """(airport, hour window, raw_id, flight code) per record; the window is the UTC hour of loading."""
    return stg.select("departure_airport_iata",
                      F.window("ingestion_timestamp", "1 hour").getField("start").alias("window_start"),
                      "raw_id", keys.flight_code(F.col("flight_icao"), F.col("flight_iata")).alias("code")
                      ).withColumn("window_day", F.to_date("window_start"))


def movements_from_rows(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*MOVEMENT_KEY).agg(
        F.count_distinct("raw_id").alias("records"), F.count_distinct("code").alias("listings"),
        F.min("window_day").alias("window_day"))


def stream_airport_movements(records: DataFrame, root: str) -> DataFrame:
    """Hourly record and listing counts per departure airport, merged as micro-batches arrive."""
    table = KeyedTable(records.sparkSession, root, MOVEMENT_KEY, "window_day", movements_from_rows)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        table.merge(movement_rows(staging.stg_flights(batch)), epoch_id)

    run_to_end(records.writeStream.foreachBatch(merge), f"{root}/_checkpoint")
    return table.read().select(*MOVEMENT_KEY, "records", "listings")


# --- delay alerts ------------------------------------------------------------------------------------------

def alert_rows(stg: DataFrame, threshold: int = ALERT_DELAY_MINUTES) -> DataFrame:
    return stg.filter(F.col("departure_delay_minutes") >= threshold).select(
        *history.listing_key(), "raw_id", "ingestion_timestamp", "departure_delay_minutes")


def alerts_from_rows(rows: DataFrame) -> DataFrame:
    """The earliest qualifying snapshot per listing (by load time, then raw_id)."""
    first = F.min_by(F.struct("raw_id", "ingestion_timestamp", "departure_delay_minutes"),
                     F.struct("ingestion_timestamp", "raw_id"))
    return rows.groupBy(*history.LISTING).agg(first.alias("a")).select(
        *history.LISTING, F.col("a.raw_id").alias("raw_id"), F.col("a.ingestion_timestamp").alias("alert_time"),
        F.col("a.departure_delay_minutes").alias("delay_minutes"))


def stream_delay_alerts(records: DataFrame, root: str, threshold: int = ALERT_DELAY_MINUTES) -> DataFrame:
    """One alert per listing: its first snapshot with a departure delay of ``threshold`` minutes or more.

    An alert is rewritten only when a snapshot arrives that is earlier than the one it was raised from,
    so late files cannot leave a later snapshot as the alert.
    """
    table = KeyedTable(records.sparkSession, root, history.LISTING, "flight_date", alerts_from_rows)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        table.merge(alert_rows(staging.stg_flights(batch), threshold), epoch_id)

    run_to_end(records.writeStream.foreachBatch(merge), f"{root}/_checkpoint")
    return table.read().select(*history.LISTING, "raw_id", "alert_time", "delay_minutes")
