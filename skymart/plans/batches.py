"""Landed-batch monitoring: coverage gaps, short batches, late snapshots and record lineage per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions import calendar
from skymart.plans import marts, quality

BATCH = ["source_endpoint", "batch_id"]
HOUR_SECONDS = 3600


def batch_coverage_gaps(raw: DataFrame) -> DataFrame:
    """Maximal runs of hours with no landed batch between a source's first and last landed hour.

    Raw rows are first reduced to distinct (source, hour) pairs; the gap search then orders only those, so a
    window partition holds one row per landed hour of a source.
    """
    hours = raw.select("source_endpoint", calendar.batch_hour(F.col("batch_id")).alias("hour")).filter(
        F.col("hour").isNotNull()).distinct()
    prev = F.lag("hour").over(Window.partitionBy("source_endpoint").orderBy("hour"))
    steps = hours.withColumn("prev", prev).filter(F.col("prev").isNotNull())
    missing = ((F.unix_seconds("hour") - F.unix_seconds("prev")) / HOUR_SECONDS - 1).cast("long")
    return (steps.withColumn("missing_hours", missing).filter(F.col("missing_hours") > 0)
            .select("source_endpoint", (F.col("prev") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
                    "missing_hours"))


def batch_volume_anomalies(raw: DataFrame) -> DataFrame:
    """Batches with fewer than half the rows of their source's median batch."""
    sizes = raw.groupBy(*BATCH).agg(F.count(F.lit(1)).alias("rows"))
    medians = sizes.groupBy("source_endpoint").agg(F.median("rows").cast("double").alias("source_median"))
    return sizes.join(medians, "source_endpoint").select(
        *BATCH, "rows", "source_median", (F.col("rows") < F.col("source_median") / 2).alias("is_short"))


def late_snapshots(flat: DataFrame) -> DataFrame:
    """Per batch, snapshots landed two or more days after their flight date, or dated more than a day ahead."""
    lag = F.datediff(F.to_date("ingestion_timestamp"), F.col("flight_date"))
    dated = flat.filter(F.col("flight_date").isNotNull()).select(*BATCH, lag.alias("lag_days"))
    agg = dated.groupBy(*BATCH).agg(
        F.count_if(F.col("lag_days") >= 2).alias("late_rows"), F.count_if(F.col("lag_days") < -1).alias("future_rows"),
        F.max("lag_days").alias("max_lag_days"))
    return agg.filter((F.col("late_rows") > 0) | (F.col("future_rows") > 0))


def batch_lineage_reconciliation(raw: DataFrame, flat: DataFrame) -> DataFrame:
    """Per batch: raw, staged, quarantined, fact-eligible and fact-contributing rows.

    The fact's kept rows are found on the flattened feed itself, which still carries each row's endpoint,
    so no join back from the fact to the raw table is needed.
    """
    checked = quality.with_reasons(raw).select(*BATCH, (F.size("reasons") > 0).alias("rejected"))
    counts = checked.groupBy(*BATCH).agg(F.count(F.lit(1)).alias("raw_rows"),
                                         F.count_if("rejected").alias("quarantined_rows"))
    eligible = F.col("flight_date").isNotNull() & F.col("departure_airport_iata").isNotNull() & F.col(
        "arrival_airport_iata").isNotNull()
    staged = flat.groupBy(*BATCH).agg(F.count(F.lit(1)).alias("staged_rows"),
                                      F.count_if(eligible).alias("eligible_rows"))
    fact_rows = marts.fact_grain(flat).groupBy(*BATCH).agg(F.count(F.lit(1)).alias("fact_rows"))
    return (counts.join(staged, BATCH, "left").join(fact_rows, BATCH, "left")
            .select(*BATCH, "raw_rows", F.coalesce("staged_rows", F.lit(0)).alias("staged_rows"), "quarantined_rows",
                    F.coalesce("eligible_rows", F.lit(0)).alias("eligible_rows"),
                    F.coalesce("fact_rows", F.lit(0)).alias("fact_rows")))
