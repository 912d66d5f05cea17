"""Physical flights: one row per operating flight, merging the listings sold under other codes.

A listing that carries a codeshare object names the operator's airline and number; that pair identifies the
physical flight. Listings without one are the operator's own and identify it by their own airline and number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.functions import keys
from skymart.operators.dedup import asc_last, keep_first
from skymart.operators.lookup import lookup
from skymart.plans.staging import CODESHARE_OBJECT

GRAIN = ["flight_date", "departure_airport_iata", "arrival_airport_iata", "operating_id"]
PHYSICAL_COLUMNS = GRAIN + ["flight_code", "raw_id", "flight_status", "departure_delay_minutes",
                            "arrival_delay_minutes", "has_codeshare", "codeshare_count"]


def operating_id():
    """The operator's airline code and number, else the listing's own, else its flight code."""
    cs_iata, cs_number = F.col("codeshare_airline_iata"), F.col("codeshare_flight_number")
    own_iata, own_number = F.col("airline_iata"), F.col("flight_number")
    return (F.when(cs_iata.isNotNull() & cs_number.isNotNull(), F.concat(F.upper(cs_iata), F.lit(" "), cs_number))
            .when(own_iata.isNotNull() & own_number.isNotNull(), F.concat(F.upper(own_iata), F.lit(" "), own_number))
            .otherwise(keys.flight_code(F.col("flight_icao"), F.col("flight_iata"))))


def physical_flights_wide(flat: DataFrame) -> DataFrame:
    """Every column of each physical flight's kept listing, plus the physical-flight columns.

    ``flat`` is the flattened feed with its extra columns (see ``staging.flatten``). The kept listing has no
    codeshare object if one exists, then the smallest marketing IATA code, the newest snapshot, the smallest
    row id: a keep-first window that Spark trims map-side before its shuffle. ``codeshare_count`` counts
    distinct flight codes of the group's listings with a codeshare object: a grouped distinct count, also
    combined map-side. So even a group holding a large share of the rows (many copies of one record) is
    reduced before it is shuffled; the two one-row-per-flight results are joined on the grain, NULLs equal.
    """
    eligible = flat.dropna(how="any", subset=["flight_date", "departure_airport_iata", "arrival_airport_iata"]) \
        .withColumn("operating_id", operating_id())
    code = keys.flight_code(F.col("flight_icao"), F.col("flight_iata"))
    kept = keep_first(eligible, GRAIN, [F.col(CODESHARE_OBJECT).asc(), asc_last("airline_iata"),
                                        F.col("ingestion_timestamp").desc(), F.col("raw_id").asc()])
    kept = kept.withColumn("flight_code", code).withColumn("has_codeshare", F.col(CODESHARE_OBJECT))
    listed = eligible.groupBy(*[F.col(c).alias(f"__{c}") for c in GRAIN]).agg(
        F.count_distinct(F.when(F.col(CODESHARE_OBJECT), code)).cast("int").alias("codeshare_count"))
    cond = [kept[c].eqNullSafe(listed[f"__{c}"]) for c in GRAIN]
    return kept.join(listed, cond, "inner").drop(*[f"__{c}" for c in GRAIN])


def physical_flights(flat: DataFrame) -> DataFrame:
    return physical_flights_wide(flat).select(*PHYSICAL_COLUMNS)


def operating_code():
    """The operating airline's code, upper-cased: the codeshare operator's IATA, else the listing's own."""
    cs_iata = F.col("codeshare_airline_iata")
    return F.when(F.col(CODESHARE_OBJECT) & cs_iata.isNotNull(), F.upper(cs_iata)).otherwise(
        F.upper(F.coalesce("airline_iata", "airline_icao")))


def airline_by_upper_code(dim_airline: DataFrame) -> DataFrame:
    """One dimension row per upper-cased natural code: the one with the smallest original code."""
    natural = F.coalesce("airline_iata", "airline_icao")
    return keep_first(dim_airline.withColumn("upper_code", F.upper(natural)), ["upper_code"],
                      [asc_last(natural)]).select("upper_code", "airline_key")


def with_operating_airline(wide: DataFrame, dim_airline: DataFrame) -> DataFrame:
    """Add ``operating_code`` and ``operating_airline_key`` to physical flights.

    Codes are matched upper-cased against a dimension reduced to one row per upper-cased code, so case
    variants of one airline cannot fan a flight out into several rows.
    """
    with_code = wide.withColumn("operating_code", operating_code())
    reduced = airline_by_upper_code(dim_airline)
    return lookup(with_code, F.col("operating_code"), reduced, F.col("upper_code"), F.col("airline_key"),
                  "operating_airline_key")


def fact_operating_airline(wide: DataFrame, dim_airline: DataFrame) -> DataFrame:
    return with_operating_airline(wide, dim_airline).select(*GRAIN, "operating_code", "operating_airline_key")
