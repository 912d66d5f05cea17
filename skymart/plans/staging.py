"""Staging models: the raw feed flattened, typed and reduced to one row per entity.

``stg_flights`` is one typed row per raw row, with no filter and no deduplication. The entity models collect
airports, airlines and aircraft from it, in every role they appear in, and keep one whole tuple per code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart.functions import payload
from skymart.operators.dedup import asc_last, keep_first

LINEAGE = ["raw_id", "batch_id", "pipeline_run_id", "ingestion_timestamp"]
STG_FLIGHT_COLUMNS = LINEAGE + payload.flattened_names()

# Extra columns that staging keeps for downstream models but does not publish.
SOURCE_ENDPOINT = "source_endpoint"
CODESHARE_OBJECT = "codeshare_is_object"


def flatten(raw: DataFrame, keep_extras: bool = False, more: tuple[Column, ...] = ()) -> DataFrame:
    """Parse each raw record once and read every modelled path from it.

    With ``keep_extras`` the result also carries ``source_endpoint`` and ``codeshare_is_object`` (the
    codeshare key holds an object, not JSON null), which later models need and staging does not publish.
    ``more`` columns may read the raw columns and the parsed record, so they cost no parse of their own.
    """
    parsed = payload.with_record(raw)
    extras = []
    if keep_extras:
        extras = [F.col(SOURCE_ENDPOINT), payload.is_object_at(payload.recorded_codeshare(), "$").alias(CODESHARE_OBJECT)]
    return parsed.select(*[F.col(c) for c in LINEAGE], *payload.flattened_columns(), *extras, *more)


def stg_flights(raw: DataFrame) -> DataFrame:
    """One typed row of 41 columns per raw row."""
    return flatten(raw).select(*STG_FLIGHT_COLUMNS)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a staging relation under a name that SQL can read."""
    df.createOrReplaceTempView(name)
    return df


def _cleaned_zone(tz):
    return F.when(~(tz.startswith("+") | tz.startswith("-")), tz)


def stg_airports(stg: DataFrame) -> DataFrame:
    """One row per IATA code over both roles, choosing the tuple with the smallest name.

    Ties go to the valid zone, then the ICAO code, then the raw zone, NULLs last at every step.
    """
    roles = [
        stg.filter(F.col(f"{side}_airport_iata").isNotNull()).select(
            F.col(f"{side}_airport_iata").alias("airport_iata"),
            F.col(f"{side}_airport_icao").alias("airport_icao"),
            F.col(f"{side}_airport_name").alias("airport_name"),
            F.col(f"{side}_timezone").alias("timezone"),
        )
        for side in payload.SIDES
    ]
    tuples = roles[0].unionByName(roles[1]).distinct()
    return keep_first(tuples, ["airport_iata"], [
        asc_last("airport_name"), asc_last(_cleaned_zone(F.col("timezone"))), asc_last("airport_icao"),
        asc_last("timezone")])


def stg_airlines(stg: DataFrame) -> DataFrame:
    """Marketing and operating airlines, one row per IATA-else-ICAO code compared exactly."""
    marketing = stg.filter(F.col("airline_iata").isNotNull() | F.col("airline_icao").isNotNull()).select(
        "airline_iata", "airline_icao", "airline_name")
    operating = stg.filter(F.col("is_codeshare") & F.col("codeshare_airline_iata").isNotNull()).select(
        F.col("codeshare_airline_iata").alias("airline_iata"),
        F.col("codeshare_airline_icao").alias("airline_icao"),
        F.col("codeshare_airline_name").alias("airline_name"),
    )
    tuples = marketing.unionByName(operating).distinct()
    return keep_first(tuples, [F.coalesce("airline_iata", "airline_icao")], [
        asc_last("airline_name"), asc_last("airline_iata"), asc_last("airline_icao")])


def stg_aircraft(stg: DataFrame) -> DataFrame:
    """Aircraft with a transponder code, one row per code."""
    seen = stg.filter(F.col("aircraft_icao24").isNotNull()).select(
        "aircraft_icao24", "aircraft_registration", "aircraft_type_iata", "aircraft_type_icao")
    return keep_first(seen, ["aircraft_icao24"], [
        asc_last("aircraft_registration"), asc_last("aircraft_type_iata"), asc_last("aircraft_type_icao")])
