"""Operational reports over the marts and physical flights: delays, reliability, traffic, network.

Reports aggregate first and join or rank afterwards, so the data that crosses a shuffle is one partial
aggregate row per group and task, even when a hub airport holds a large share of all flights.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions import calendar
from skymart.operators.dedup import keep_first
from skymart.operators.lookup import lookup

ROUTE = ["departure_airport_iata", "arrival_airport_iata"]
# Arrival delay under this many minutes counts as on time.
ON_TIME_MINUTES = 15
# Departure delay buckets: label and lower bound in minutes, in ascending order.
DELAY_BUCKETS = [("<0", None), ("0-14", 0), ("15-29", 15), ("30-59", 30), ("60-119", 60), ("120+", 120)]


def airport_departure_delay(fact: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Flights and mean departure delay per departure airport.

    The fact is aggregated on its airport key first (map-side partial aggregation), so only one row per
    airport and task is shuffled even when a hub holds a large share of the flights; the small aggregated
    result is then labelled with the airport code.
    """
    per_key = fact.groupBy("departure_airport_key").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("departure_delay_minutes").alias("mean_departure_delay"))
    airports = dim_airport.select(F.col("airport_key").alias("departure_airport_key"), "airport_iata")
    return per_key.join(airports, "departure_airport_key", "left").select(
        "airport_iata", "flights", "mean_departure_delay")


def delay_counts(wide: DataFrame) -> DataFrame:
    """How many flights each day, route, scheduled hour and departure delay had, in the column ``n_flights``.

    The delay and traffic reports take these counts in place of single flights and give the same rows. Counts of several
    days can be put together, and still give exact medians.
    """
    hour = F.date_trunc("hour", "departure_scheduled").alias("departure_scheduled")
    return wide.groupBy("flight_date", *ROUTE, hour, "departure_delay_minutes").agg(F.count("*").alias("n_flights"))


def _flights_in(row_source: DataFrame) -> Column:
    """How many flights a row stands for: one, unless it counts them."""
    return F.col("n_flights") if "n_flights" in row_source.columns else F.lit(1)


def _mean_delay(delay: Column, flights: Column) -> Column:
    return F.sum(delay * flights) / F.sum(F.when(delay.isNotNull(), flights))


def _delay_stats(delay: Column, flights: Column) -> list[Column]:
    """Flights, reported delays and their mean, median and maximum.

    The exact median keeps a count per distinct delay value, so its state is bounded by the number of
    distinct delays, not by the number of flights.
    """
    return [
        F.sum(flights).cast("long").alias("flights"),
        F.coalesce(F.sum(F.when(delay.isNotNull(), flights)), F.lit(0)).cast("long").alias("reported_delays"),
        _mean_delay(delay, flights).alias("mean_delay"),
        F.percentile(delay, 0.5, flights).cast("double").alias("median_delay"),
        F.max(delay).alias("max_delay"),
    ]


def delay_by_route(wide: DataFrame) -> DataFrame:
    return wide.groupBy(*ROUTE).agg(*_delay_stats(F.col("departure_delay_minutes"), _flights_in(wide)))


def delay_by_calendar(wide: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Delay statistics by month name, weekday name, season and weekend flag.

    The calendar has one row per day of a fixed range, so it is broadcast; each flight then contributes one
    row per attribute and all four are aggregated in one pass.
    """
    days = F.broadcast(dim_date.select(F.col("full_date").alias("flight_date"), "month_name", "day_of_week_name",
                                       "season", "is_weekend"))
    joined = wide.select("flight_date", "departure_delay_minutes", _flights_in(wide).alias("n")).join(days, "flight_date", "inner")
    attributes = F.array(*[
        F.struct(F.lit(name).alias("attribute"), F.col(name).cast("string").alias("value"))
        for name in ("month_name", "day_of_week_name", "season", "is_weekend")])
    exploded = joined.select(F.inline(attributes), "departure_delay_minutes", "n")
    return exploded.groupBy("attribute", "value").agg(*_delay_stats(F.col("departure_delay_minutes"), F.col("n")))


def delay_by_hour(wide: DataFrame) -> DataFrame:
    delay, flights = F.col("departure_delay_minutes"), _flights_in(wide)
    delayed = F.coalesce(F.sum(F.when(delay >= 15, flights)), F.lit(0)).cast("long")
    return (wide.filter(F.col("departure_scheduled").isNotNull())
            .groupBy(F.hour("departure_scheduled").alias("hour_utc"))
            .agg(*_delay_stats(delay, flights)[:3], delayed.alias("delayed_15")))


def _rate(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole)


def airline_reliability(operating: DataFrame, on_time_minutes: int = ON_TIME_MINUTES) -> DataFrame:
    """Per operating airline code: flights, cancelled and diverted rates, and on-time arrival rate."""
    status, arr = F.col("flight_status"), F.col("arrival_delay_minutes")
    agg = operating.groupBy("operating_code").agg(
        F.max("operating_airline_key").alias("operating_airline_key"),
        F.count(F.lit(1)).alias("flights"),
        F.count_if(status == "cancelled").alias("cancelled"),
        F.count_if(status == "diverted").alias("diverted"),
        F.count(arr).alias("reported_arrivals"),
        F.count_if(arr < on_time_minutes).alias("on_time"))
    return agg.select(
        "operating_code", "operating_airline_key", "flights",
        (F.col("cancelled") / F.col("flights")).alias("cancelled_rate"),
        (F.col("diverted") / F.col("flights")).alias("diverted_rate"),
        "reported_arrivals",
        _rate(F.col("on_time"), F.col("reported_arrivals")).alias("on_time_rate"))


def _movements(wide: DataFrame, time_col: str | None = None) -> DataFrame:
    """One row per departure and per arrival: (airport_iata, flight_date, is_departure, n[, at]), for ``n`` flights each."""
    sides = []
    for side, is_dep in (("departure", True), ("arrival", False)):
        cols = [F.col(f"{side}_airport_iata").alias("airport_iata"), F.col("flight_date"),
                F.lit(is_dep).alias("is_departure"), _flights_in(wide).alias("n")]
        if time_col:
            cols.append(F.col(f"{side}_{time_col}").alias("at"))
        sides.append(wide.select(*cols))
    return sides[0].unionByName(sides[1])


def airport_traffic_daily(wide: DataFrame, dim_airport: DataFrame) -> DataFrame:
    moves = _movements(wide).groupBy("airport_iata", "flight_date").agg(
        F.sum(F.when(F.col("is_departure"), F.col("n")).otherwise(0)).cast("long").alias("departures"),
        F.sum(F.when(F.col("is_departure"), 0).otherwise(F.col("n"))).cast("long").alias("arrivals"))
    keyed = lookup(moves, F.col("airport_iata"), dim_airport, F.col("airport_iata"), F.col("airport_key"),
                   "airport_key")
    return keyed.select("airport_iata", "airport_key", "flight_date", "departures", "arrivals",
                        (F.col("departures") + F.col("arrivals")).alias("movements"))


def airport_hourly_peaks(wide: DataFrame) -> DataFrame:
    """Busiest UTC hour of day per airport by scheduled movements; the smallest hour wins ties."""
    hourly = (_movements(wide, "scheduled").filter(F.col("at").isNotNull())
              .groupBy("airport_iata", F.hour("at").alias("hour"))
              .agg(F.count(F.lit(1)).alias("movements")))
    totals = F.sum("movements").over(Window.partitionBy("airport_iata"))
    ranked = keep_first(hourly.withColumn("total_movements", totals), ["airport_iata"],
                        [F.col("movements").desc(), F.col("hour").asc()])
    return ranked.select("airport_iata", F.col("hour").alias("peak_hour"),
                         F.col("movements").alias("peak_movements"), "total_movements")


def route_traffic_monthly(operating: DataFrame) -> DataFrame:
    return operating.groupBy(*ROUTE, calendar.month_label(F.col("flight_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_distinct("operating_code").alias("operators"),
        F.sum("codeshare_count").cast("long").alias("codeshare_listings"))


def codeshare_partners(flat: DataFrame) -> DataFrame:
    """Marketing airlines selling seats on each operator's flights: listings and distinct flights."""
    listings = flat.filter(F.col("codeshare_is_object") & F.col("codeshare_airline_iata").isNotNull()).select(
        F.upper("codeshare_airline_iata").alias("operating_code"),
        F.upper(F.coalesce("airline_iata", "airline_icao")).alias("marketing_code"),
        F.struct("flight_date", F.coalesce("flight_icao", "flight_iata").alias("code")).alias("flight"))
    return listings.groupBy("operating_code", "marketing_code").agg(
        F.count(F.lit(1)).alias("listings"), F.count_distinct("flight").alias("distinct_flights"))


def top_delayed_routes(wide: DataFrame, top: int = 10, min_reported: int = 5) -> DataFrame:
    """The ``top`` routes by mean departure delay in each month, among routes with enough reports."""
    monthly = (wide.filter(F.col("departure_delay_minutes").isNotNull())
               .groupBy(calendar.month_label(F.col("flight_date")).alias("month"), *ROUTE)
               .agg(F.avg("departure_delay_minutes").alias("mean_delay"),
                    F.count(F.lit(1)).alias("reported_delays"))
               .filter(F.col("reported_delays") >= min_reported))
    order = Window.partitionBy("month").orderBy(F.col("mean_delay").desc(), F.col("reported_delays").desc(),
                                                *[F.col(c).asc() for c in ROUTE])
    return (monthly.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("month", "rank", *ROUTE, "mean_delay", "reported_delays"))


def on_time_trend_rolling(operating: DataFrame, days: int = 7, on_time_minutes: int = ON_TIME_MINUTES
                          ) -> DataFrame:
    """Trailing ``days``-day on-time arrival rate per operating airline and flight date.

    Flights are first reduced to one row per code and day; the trailing window then runs over those daily
    rows, ordered by day number, so its state is one row per day whatever the traffic.
    """
    arr = F.col("arrival_delay_minutes")
    daily = (operating.filter(F.col("operating_code").isNotNull())
             .groupBy("operating_code", "flight_date")
             .agg(F.count(F.lit(1)).alias("flights"), F.count(arr).alias("reported"),
                  F.count_if(arr < on_time_minutes).alias("on_time")))
    w = Window.partitionBy("operating_code").orderBy(F.unix_date("flight_date")).rangeBetween(-(days - 1), 0)
    rolled = daily.select("operating_code", "flight_date",
                          F.sum("flights").over(w).alias("flights_7d"),
                          F.sum("reported").over(w).alias("reported_7d"),
                          F.sum("on_time").over(w).alias("on_time_7d"))
    return rolled.select("operating_code", "flight_date", "flights_7d", "reported_7d",
                         _rate(F.col("on_time_7d"), F.col("reported_7d")).alias("on_time_rate_7d"))


def block_time_by_route(wide: DataFrame) -> DataFrame:
    """Mean scheduled and actual block minutes per route over flights that really flew."""
    ds, as_, da, aa = (F.col(c) for c in ("departure_scheduled", "arrival_scheduled", "departure_actual",
                                          "arrival_actual"))
    flown = wide.filter((ds < as_) & da.isNotNull() & aa.isNotNull() & (da < aa))
    return flown.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(calendar.seconds_between(ds, as_) / 60).alias("mean_scheduled_minutes"),
        F.avg(calendar.seconds_between(da, aa) / 60).alias("mean_actual_minutes"))


def delay_bucket(delay: Column) -> Column:
    expr = F.when(delay < DELAY_BUCKETS[1][1], F.lit(DELAY_BUCKETS[0][0]))
    for (label, low), (_, high) in zip(DELAY_BUCKETS[1:], DELAY_BUCKETS[2:] + [(None, None)]):
        expr = expr.when(delay < high, F.lit(label)) if high is not None else expr.otherwise(F.lit(label))
    return expr


def delay_histogram(operating: DataFrame) -> DataFrame:
    delay = F.col("departure_delay_minutes")
    return (operating.filter(delay.isNotNull())
            .groupBy("operating_code", delay_bucket(delay).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("flights")))


def new_routes_monthly(wide: DataFrame) -> DataFrame:
    """Each route's first month of service, its first flight date and its flights that month."""
    monthly = wide.groupBy(*ROUTE, calendar.month_label(F.col("flight_date")).alias("first_month")).agg(
        F.min("flight_date").alias("first_flight_date"), F.count(F.lit(1)).alias("flights_in_first_month"))
    return keep_first(monthly, ROUTE, [F.col("first_month").asc()]).select(
        *ROUTE, "first_month", "first_flight_date", "flights_in_first_month")


def aircraft_utilization_daily(wide: DataFrame) -> DataFrame:
    """Legs, scheduled block minutes and airports touched per aircraft and UTC day."""
    ds, as_ = F.col("departure_scheduled"), F.col("arrival_scheduled")
    legs = wide.filter(F.col("aircraft_icao24").isNotNull() & ds.isNotNull()).select(
        "aircraft_icao24", F.to_date(ds).alias("day"),
        F.when(as_ > ds, calendar.whole_minutes_between(ds, as_)).alias("block"),
        F.array("departure_airport_iata", "arrival_airport_iata").alias("codes"))
    per_day = legs.groupBy("aircraft_icao24", "day").agg(
        F.count(F.lit(1)).alias("legs"), F.coalesce(F.sum("block"), F.lit(0)).cast("long").alias("block_minutes"))
    airports = (legs.select("aircraft_icao24", "day", F.explode("codes").alias("code"))
                .groupBy("aircraft_icao24", "day").agg(F.count_distinct("code").alias("airports")))
    return per_day.join(airports, ["aircraft_icao24", "day"], "left").select(
        "aircraft_icao24", "day", "legs", "block_minutes", F.coalesce("airports", F.lit(0)).alias("airports"))


def airport_zone_variants(stg: DataFrame) -> DataFrame:
    """(airport, zone text) pairs of airports reported with more than one distinct zone."""
    roles = [stg.filter(F.col(f"{side}_airport_iata").isNotNull()).select(
        F.col(f"{side}_airport_iata").alias("airport_iata"), F.col(f"{side}_timezone").alias("timezone"))
        for side in ("departure", "arrival")]
    pairs = reduce(DataFrame.unionByName, roles).groupBy("airport_iata", "timezone").agg(
        F.count(F.lit(1)).alias("rows"))
    zones = F.count("timezone").over(Window.partitionBy("airport_iata"))
    tz = F.col("timezone")
    return (pairs.withColumn("zones", zones).filter(F.col("zones") > 1)
            .select("airport_iata", "timezone", "rows", (tz.startswith("+") | tz.startswith("-")).alias("is_offset")))
