"""The tables behind the dashboards, all made from one staging table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skymart.plans import marts, physical, reports, staging

#: Columns of a physical flight that the reports read.
REPORTED = ["flight_date", *reports.ROUTE, "departure_scheduled", "departure_delay_minutes", "arrival_delay_minutes", "flight_status",
            "operating_code", "operating_airline_key"]


def refresh(flat: DataFrame, out_dir: str) -> DataFrame:
    """Rewrite the delay, reliability and traffic reports in full from a stored flattened feed (see ``staging.flatten``).

    Physical flights are formed once and kept with the columns that the reports read; the delay and traffic reports then
    read counts of them. Returns one row per report: its name, its rows and the flights or movements in them.
    """
    stg = flat.select(*staging.STG_FLIGHT_COLUMNS)
    airports = marts.publish_table(marts.dim_airport(staging.stg_airports(stg)), f"{out_dir}/dim_airport")
    airlines = marts.dim_airline(staging.stg_airlines(stg))
    operated = physical.with_operating_airline(physical.physical_flights_wide(flat), airlines)
    flights = marts.publish_table(operated.select(*REPORTED), f"{out_dir}/flights")
    counts = marts.publish_table(reports.delay_counts(flights), f"{out_dir}/delay_counts")
    written = {name: marts.publish_table(report, f"{out_dir}/{name}") for name, report in {
        "delay_by_route": reports.delay_by_route(counts),
        "delay_by_calendar": reports.delay_by_calendar(counts, marts.dim_date(flat.sparkSession)),
        "delay_by_hour": reports.delay_by_hour(counts),
        "airline_reliability": reports.airline_reliability(flights),
        "airport_traffic_daily": reports.airport_traffic_daily(counts, airports),
    }.items()}
    return reduce(DataFrame.union, (_summary(name, report) for name, report in written.items()))


def _summary(name: str, report: DataFrame) -> DataFrame:
    total = F.sum("movements" if "movements" in report.columns else "flights")
    return report.agg(F.lit(name).alias("report_name"), F.count("*").alias("row_count"), F.coalesce(total, F.lit(0)).alias("flights_total"))
