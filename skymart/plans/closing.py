"""Closing the books: each flight date's figures are frozen some days later, and what arrives after that restates them.

The closed flights are a lasting table with one part per closing. A part counts once the log names it, and the log is
written last, so a closing that was stopped half-way is simply started again and no date is ever closed twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.plans import physical

DAYS_OPEN = 2
FIGURES = ["flight_status", "departure_delay_minutes"]
FLIGHTS_SCHEMA = ("flight_date date, departure_airport_iata string, arrival_airport_iata string, operating_id string, flight_status string,"
                  " departure_delay_minutes bigint")
LOG_SCHEMA = "until date"


class ClosedDays:
    """The closed flight dates under ``root``. A date closes at 00:00 UTC ``days_open`` days after it."""

    def __init__(self, spark: SparkSession, root: str, days_open: int = DAYS_OPEN):
        self.spark = spark
        self.flights_path = f"{root.rstrip('/')}/flights"
        self.log_path = f"{root.rstrip('/')}/closings"
        self.days_open = days_open

    @classmethod
    def create(cls, spark: SparkSession, root: str, days_open: int = DAYS_OPEN) -> ClosedDays:
        """Start with nothing closed."""
        days = cls(spark, root, days_open)
        spark.createDataFrame([], LOG_SCHEMA).write.parquet(days.log_path)
        spark.createDataFrame([], f"{FLIGHTS_SCHEMA}, until date").write.partitionBy("until").parquet(days.flights_path)
        return days

    def _log(self) -> DataFrame:
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def until(self) -> dt.date | None:
        """The last closed flight date."""
        return self._log().agg(F.max("until")).first()[0]

    def flights(self) -> DataFrame:
        """The physical flights of every closed date, as they were known when it closed."""
        stored = self.spark.read.schema(f"{FLIGHTS_SCHEMA}, until date").parquet(self.flights_path)
        return stored.join(self._log().distinct(), "until", "left_semi").drop("until")

    def close(self, flat: DataFrame) -> dt.date | None:
        """Close the dates that are due by the newest record of a flattened feed, and return the last closed date.

        Dates closed before stay as they are, whatever the feed says of them now.
        """
        last = self.until()
        due = flat.agg(F.date_sub(F.to_date(F.max("ingestion_timestamp")), self.days_open)).first()[0]
        if due is None or (last and due <= last):
            return last
        known = flat.filter((F.col("flight_date") <= F.lit(due)) & (F.col("flight_date") > F.lit(last) if last else F.lit(True))
                            & (F.col("ingestion_timestamp") < F.date_add("flight_date", self.days_open).cast("timestamp")))
        physical.physical_flights_wide(known).select(*physical.GRAIN, *FIGURES).write.mode("overwrite").parquet(f"{self.flights_path}/until={due}")
        self.spark.range(1).select(F.lit(due).alias("until")).write.mode("append").parquet(self.log_path)
        return due

    def restatements(self, flat: DataFrame) -> DataFrame:
        """Per closed date with flights: the figures when it closed, those of the feed now, and how many flights differ."""
        now = physical.physical_flights_wide(flat.filter(F.col("flight_date") <= F.lit(self.until()).cast("date")))
        both = (self.flights().select(*physical.GRAIN, F.struct(*FIGURES).alias("closed"), F.lit(None).alias("final"))
                .unionByName(now.select(*physical.GRAIN, F.lit(None).alias("closed"), F.struct(*FIGURES).alias("final"))))
        flights = both.groupBy(*physical.GRAIN).agg(F.max("closed").alias("closed"), F.max("final").alias("final"))
        differs = F.col("closed").isNotNull() & F.col("final").isNotNull() & ~F.col("closed").eqNullSafe(F.col("final"))
        sets = ("closed", "final")
        return flights.groupBy("flight_date").agg(
            *(F.count(s).alias(f"{s}_flights") for s in sets),
            *(F.count_if(F.col(f"{s}.flight_status") == "cancelled").alias(f"{s}_cancelled") for s in sets),
            *(F.avg(f"{s}.departure_delay_minutes").alias(f"{s}_mean_delay") for s in sets),
            F.count_if(differs).alias("restated_flights")).filter(F.col("final_flights") > 0)
