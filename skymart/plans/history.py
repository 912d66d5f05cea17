"""The life of flight listings across repeated snapshots: status board, history and status transitions.

A listing is a flight date, flight code (ICAO else IATA) and route; NULL parts group together. Latest and
first snapshots are chosen with ``min_by``/``max_by`` aggregates, which combine map-side, so a listing polled
very often never lands in one task whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions import keys
from skymart.operators.dedup import newest_first_key

BOARD_FIELDS = ["flight_status", "departure_estimated", "arrival_estimated"]


def listing_key() -> list[Column]:
    return [F.col("flight_date"), keys.flight_code(F.col("flight_icao"), F.col("flight_iata")).alias("flight_code"),
            F.col("departure_airport_iata"), F.col("arrival_airport_iata")]


LISTING = ["flight_date", "flight_code", "departure_airport_iata", "arrival_airport_iata"]


def status_board(stg: DataFrame) -> DataFrame:
    """Newest state of every listing: status, estimated times, last seen and distinct snapshots."""
    return board_from_snapshots(listing_snapshots(stg))


def listing_snapshots(stg: DataFrame) -> DataFrame:
    """The compact snapshot rows a status board is computed from."""
    return stg.select(*listing_key(), "raw_id", "ingestion_timestamp", *BOARD_FIELDS)


def board_from_snapshots(keyed: DataFrame) -> DataFrame:
    """One board row per listing from ``listing_snapshots`` rows (copies of a snapshot count once)."""
    latest = F.min_by(F.struct("ingestion_timestamp", *BOARD_FIELDS),
                      newest_first_key("ingestion_timestamp", "raw_id"))
    board = keyed.groupBy(*LISTING).agg(latest.alias("latest"),
                                        F.count_distinct("raw_id").alias("snapshots"))
    return board.select(*LISTING, *[F.col(f"latest.{c}").alias(c) for c in BOARD_FIELDS],
                        F.col("latest.ingestion_timestamp").alias("last_seen"), "snapshots")


def latest_flight_status(stg: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The status board as it stood at ``as_of``: only snapshots loaded by then count."""
    return status_board(stg.filter(F.col("ingestion_timestamp") <= F.lit(as_of)))


def _eligible(stg: DataFrame) -> DataFrame:
    return stg.dropna(how="any", subset=["flight_date", "departure_airport_iata", "arrival_airport_iata"])


def flight_status_history(stg: DataFrame) -> DataFrame:
    """First and last sighting, snapshot count and first and last status of every listing.

    Copies of one raw row are identical, so they change neither the extremes nor the distinct counts.
    """
    order = F.struct("ingestion_timestamp", "raw_id")
    keyed = _eligible(stg).select(*listing_key(), "raw_id", "ingestion_timestamp", "flight_status")
    return keyed.groupBy(*LISTING).agg(
        F.min("ingestion_timestamp").alias("first_seen"), F.max("ingestion_timestamp").alias("last_seen"),
        F.count_distinct("raw_id").alias("snapshots"),
        F.count_distinct("flight_status").alias("distinct_statuses"),
        F.min_by(F.struct("flight_status"), order).getField("flight_status").alias("first_status"),
        F.max_by(F.struct("flight_status"), order).getField("flight_status").alias("last_status"))


def status_transition_counts(stg: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive snapshots of a listing; NULL is a status of its own.

    Copies of one raw row are collapsed first (a distinct that combines map-side), so the ordered window
    holds each listing's distinct snapshots only, however many copies a record has.
    """
    keyed = (_eligible(stg).select(*listing_key(), "raw_id", "ingestion_timestamp", "flight_status")
             .dropDuplicates(["raw_id", "ingestion_timestamp", *LISTING]))
    w = Window.partitionBy(*LISTING).orderBy("ingestion_timestamp", "raw_id")
    steps = keyed.select(F.lag("flight_status").over(w).alias("from_status"),
                         F.col("flight_status").alias("to_status"),
                         F.row_number().over(w).alias("n"))
    changed = steps.filter((F.col("n") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return changed.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


STATE = ["flight_status", "departure_estimated", "arrival_estimated", "departure_gate"]


def flight_state_periods(stg: DataFrame) -> DataFrame:
    """Every state of every listing with the time span in which it was the newest known.

    Of a listing's snapshots loaded at the same instant the one with the smallest raw_id counts. The last period
    stays open. The aggregate leaves one row per listing and load time before the ordered windows.
    """
    keyed = _eligible(stg).select(*listing_key(), "raw_id", "ingestion_timestamp", *STATE)
    snapshots = keyed.groupBy(*LISTING, "ingestion_timestamp").agg(F.min_by(F.struct(*STATE), "raw_id").alias("state"))
    w = Window.partitionBy(*LISTING).orderBy("ingestion_timestamp")
    before = F.lag("state").over(w)
    opened = snapshots.withColumn("opens", before.isNull() | ~before.eqNullSafe(F.col("state"))).filter("opens")
    return opened.select(*LISTING, *[F.col(f"state.{c}").alias(c) for c in STATE], F.col("ingestion_timestamp").alias("valid_from"),
                         F.lead("ingestion_timestamp").over(w).alias("valid_to"))


TRUSTED_MINUTES = 15


def estimate_accuracy(stg: DataFrame, trusted_minutes: int = TRUSTED_MINUTES) -> DataFrame:
    """Per whole hour before the actual arrival, how far the arrival times estimated then were off.

    The actual arrival is the one that a listing's newest snapshot with such a time reports; it is found by an aggregate that
    combines map-side, and only snapshots with an estimate meet it. Copies of a snapshot count once.
    """
    keyed = stg.select(*listing_key(), "raw_id", "ingestion_timestamp", "arrival_estimated", "arrival_actual").dropna(how="any", subset=LISTING)
    actual = keyed.filter(F.col("arrival_actual").isNotNull()).groupBy(*LISTING).agg(
        F.min_by("arrival_actual", newest_first_key("ingestion_timestamp", "raw_id")).alias("arrived_at"))
    estimates = keyed.filter(F.col("arrival_estimated").isNotNull()).drop("arrival_actual").dropDuplicates(["raw_id"])
    forecasts = estimates.join(actual, LISTING).filter(F.col("ingestion_timestamp") < F.col("arrived_at"))
    arrived = F.unix_micros("arrived_at")
    error = (F.unix_micros("arrival_estimated") - arrived) / F.lit(60_000_000)
    lead = F.floor((arrived - F.unix_micros("ingestion_timestamp")) / F.lit(3_600_000_000)).cast("long")
    return forecasts.select(lead.alias("lead_hours"), error.alias("error")).groupBy("lead_hours").agg(
        F.count("*").alias("forecasts"), F.avg("error").alias("mean_error_minutes"), F.avg(F.abs("error")).alias("mean_abs_error_minutes"),
        (F.count_if(F.abs("error") < trusted_minutes) / F.count("*")).alias("within_15_rate"))
