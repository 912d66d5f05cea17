"""Approximate delay quantiles, distinct listings and heavy routes, and a stratified record sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions import keys
from skymart.operators import sketches

QUANTILES = [0.5, 0.9, 0.99]
HEAVY_ROUTE_SUPPORT = 0.005
SAMPLE_PER_STRATUM = 5
SAMPLE_SEED = 20260101


def delay_quantiles_approx(wide: DataFrame) -> DataFrame:
    q = sketches.approx_quantiles(wide, ["departure_airport_iata"], "departure_delay_minutes", QUANTILES)
    return q.select("departure_airport_iata", F.col("n").alias("reported_delays"),
                    *[F.col("q")[i].cast("long").alias(name) for i, name in enumerate(["p50", "p90", "p99"])])


def distinct_listings_approx(stg: DataFrame) -> DataFrame:
    dated = stg.filter(F.col("flight_date").isNotNull() & F.col("departure_airport_iata").isNotNull())
    est = sketches.approx_distinct(dated, ["departure_airport_iata", "flight_date"],
                                   keys.flight_code(F.col("flight_icao"), F.col("flight_iata")))
    return est.select("departure_airport_iata", "flight_date", F.col("approx_distinct").alias("approx_listings"))


def heavy_hitter_routes_approx(stg: DataFrame, support: float = HEAVY_ROUTE_SUPPORT) -> DataFrame:
    """Routes holding more than ``support`` of all staged rows (every route above 1% is included)."""
    return sketches.heavy_hitters(stg, ["departure_airport_iata", "arrival_airport_iata"], support)


def stratified_record_sample(raw: DataFrame, per_stratum: int = SAMPLE_PER_STRATUM, seed: int = SAMPLE_SEED
                             ) -> DataFrame:
    """Up to ``per_stratum`` raw records per source and UTC load day, each raw_id at most once."""
    units = raw.select("source_endpoint", F.to_date("ingestion_timestamp").alias("sample_day"), "raw_id", "batch_id")
    drawn = sketches.stratified_sample(units, ["source_endpoint", "sample_day"], "raw_id", per_stratum, seed,
                                       carry=["batch_id"])
    return drawn.select("source_endpoint", "sample_day", "raw_id", "batch_id")
