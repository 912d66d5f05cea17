"""Ground operations from physical flights: gate conflicts, aircraft rotations, connections, utilisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions import calendar
from skymart.operators.bands import band_join

GATE_WINDOW_MINUTES = 30
CONNECT_MIN_MINUTES = 45
CONNECT_MAX_MINUTES = 180


def gate_conflicts(wide: DataFrame, window_minutes: int = GATE_WINDOW_MINUTES) -> DataFrame:
    """Pairs of physical flights at the same departure gate scheduled less than ``window_minutes`` apart."""
    gate = ["departure_airport_iata", "departure_terminal", "departure_gate"]
    flights = wide.filter(F.col("departure_terminal").isNotNull() & F.col("departure_gate").isNotNull()
                          & F.col("departure_scheduled").isNotNull()).select(*gate, "raw_id", "departure_scheduled")
    a = flights.select(*gate, F.col("raw_id").alias("raw_id_a"), F.col("departure_scheduled").alias("at_a"))
    b = flights.select(*gate, F.col("raw_id").alias("raw_id_b"), F.col("departure_scheduled").alias("at_b"))
    width = window_minutes * 60
    pairs = band_join(a, b, gate, "at_a", "at_b", -width, width, width).filter(F.col("raw_id_a") < F.col("raw_id_b"))
    apart = F.abs(F.unix_micros("at_b") - F.unix_micros("at_a"))
    return pairs.filter(apart < F.lit(width * 1_000_000)).select(
        F.col("departure_airport_iata").alias("airport_iata"), F.col("departure_terminal").alias("terminal"),
        F.col("departure_gate").alias("gate"), "raw_id_a", "raw_id_b",
        F.floor(apart / F.lit(60_000_000)).cast("long").alias("minutes_apart"))


LATE_MINUTES = 15
MOST_TURNAROUND_MINUTES = 360


def route_delay_propagation(wide: DataFrame, late: int = LATE_MINUTES) -> DataFrame:
    """Per airport, how often a late arrival is followed by a late departure of the same aircraft."""
    arrivals = wide.select("raw_id", F.col("arrival_airport_iata").alias("airport_iata"))
    rotations = aircraft_rotations(wide).filter("same_airport").join(arrivals, "raw_id")
    arrived_late = F.coalesce(F.col("arrival_delay") >= late, F.lit(False))
    left = F.col("next_departure_delay")
    counted = rotations.groupBy("airport_iata").agg(
        F.count("*").alias("rotations"), F.count_if(arrived_late).alias("late_arrivals"),
        F.count_if(arrived_late & left.isNotNull()).alias("reported_departures"), F.count_if(arrived_late & (left >= late)).alias("late_departures"))
    return counted.withColumn("propagation_rate", F.try_divide("late_departures", "reported_departures"))


def leg_pairs(wide: DataFrame) -> DataFrame:
    """Each leg that the same aircraft follows with another, and what that next leg reports.

    The window holds one aircraft's legs, which flying time bounds, not the data volume.
    """
    legs = wide.filter(F.col("aircraft_icao24").isNotNull() & F.col("departure_scheduled").isNotNull()
                       & F.col("arrival_scheduled").isNotNull())
    w = Window.partitionBy("aircraft_icao24").orderBy("departure_scheduled", "raw_id")
    paired = legs.select("aircraft_icao24", "raw_id", "departure_airport_iata", "departure_scheduled", "arrival_airport_iata", "arrival_scheduled",
                         F.col("arrival_delay_minutes").alias("arrival_delay"),
                         F.lead("raw_id").over(w).alias("next_raw_id"), F.lead("departure_airport_iata").over(w).alias("next_departure"),
                         F.lead("departure_scheduled").over(w).alias("next_scheduled"),
                         F.lead("departure_delay_minutes").over(w).alias("next_departure_delay"))
    return (paired.filter(F.col("next_raw_id").isNotNull())
            .withColumn("same_airport", F.col("next_departure") == F.col("arrival_airport_iata"))
            .withColumn("turnaround_minutes", calendar.whole_minutes_between(F.col("arrival_scheduled"), F.col("next_scheduled"))))


def aircraft_rotations(wide: DataFrame) -> DataFrame:
    """Consecutive legs of each aircraft with turnaround minutes and the delay carried into the next leg."""
    return leg_pairs(wide).select("aircraft_icao24", "raw_id", "next_raw_id", "same_airport", "turnaround_minutes", "arrival_delay",
                                  "next_departure_delay")


def delay_root_causes(wide: DataFrame, late: int = LATE_MINUTES, most_turnaround: int = MOST_TURNAROUND_MINUTES) -> DataFrame:
    """Chains of legs over which an aircraft carried a delay along, each with the leg where it began.

    A late arrival is passed on if the next leg leaves the same airport within ``most_turnaround`` minutes, late as well.
    Chains are numbered by the rotations before them that pass nothing on, in the same window that pairs the legs.
    """
    passes = (F.col("same_airport") & (F.least("arrival_delay", "next_departure_delay") >= late)
              & F.col("arrival_delay").isNotNull() & F.col("next_departure_delay").isNotNull() & (F.col("turnaround_minutes") <= most_turnaround))
    w = Window.partitionBy("aircraft_icao24").orderBy("departure_scheduled", "raw_id")
    judged = leg_pairs(wide).withColumn("passes", F.coalesce(passes, F.lit(False)))
    chains = judged.withColumn("chain", F.count_if(~F.col("passes")).over(w)).filter("passes").groupBy("aircraft_icao24", "chain").agg(
        F.min(F.struct("departure_scheduled", "raw_id", "departure_airport_iata")).alias("first"),
        F.max(F.struct("departure_scheduled", "raw_id", "next_raw_id")).alias("last"),
        F.count("*").alias("delayed_legs"), F.sum(F.least("arrival_delay", "next_departure_delay")).alias("carried_minutes"))
    return chains.select("aircraft_icao24", F.col("first.raw_id").alias("first_raw_id"), F.col("last.next_raw_id").alias("last_raw_id"),
                         F.col("first.departure_airport_iata").alias("root_airport_iata"), F.col("first.departure_scheduled").alias("started_at"),
                         "delayed_legs", "carried_minutes")


def connection_opportunities(wide: DataFrame, min_minutes: int = CONNECT_MIN_MINUTES,
                             max_minutes: int = CONNECT_MAX_MINUTES) -> DataFrame:
    """Feasible connections per airport and arrival day: an arrival, then a departure to another place.

    Arrivals and departures of one airport are paired by a band join on hour buckets, so a hub is split into
    hourly join groups; pairs are counted straight away.
    """
    arrivals = wide.filter(F.col("arrival_scheduled").isNotNull()).select(
        F.col("arrival_airport_iata").alias("airport_iata"), F.col("raw_id").alias("arrival_id"),
        F.col("departure_airport_iata").alias("origin"), F.col("arrival_scheduled").alias("arrived_at"))
    departures = wide.filter(F.col("departure_scheduled").isNotNull()).select(
        F.col("departure_airport_iata").alias("airport_iata"), F.col("raw_id").alias("departure_id"),
        F.col("arrival_airport_iata").alias("destination"), F.col("departure_scheduled").alias("departs_at"))
    pairs = band_join(arrivals, departures, ["airport_iata"], "arrived_at", "departs_at",
                      min_minutes * 60, max_minutes * 60, 3600)
    valid = pairs.filter((F.col("arrival_id") != F.col("departure_id"))
                         & ~F.col("destination").eqNullSafe(F.col("origin")))
    return valid.groupBy("airport_iata", F.to_date("arrived_at").alias("day")).agg(
        F.count(F.lit(1)).alias("connections"), F.count_distinct("arrival_id").alias("arrivals_connecting"))
