"""Run control: the monthly request quota, its usage ledger and control table, and the run audit.

The quota admits a source's run while the requests charged to it in the run's UTC month are below the
limit. Only successful (error-free) admitted runs are charged, one request each. The control table holds,
per registered source, the month its counter belongs to; a run in a later month starts from zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skymart.functions import calendar
from skymart.operators.dedup import keep_first
from skymart.sources import pages as page_ops

MONTHLY_LIMIT = 100
# Per-source tables (control rows, registrations) grow with the number of sources, so joins with them carry
# no broadcast hint: adaptive execution broadcasts them only when their measured size is small.
QUOTA_EXHAUSTED = "Monthly API quota exhausted"


def current_watermarks(watermarks: DataFrame) -> DataFrame:
    """One control row per source: the one with the latest ``updated_at``."""
    return keep_first(watermarks, ["source_name"], [F.col("updated_at").desc(), F.col("usage_month").desc()])


def quota_check(runs: DataFrame, watermarks: DataFrame, limit: int = MONTHLY_LIMIT) -> DataFrame:
    """Replay the quota over all runs: (pipeline_run_id, source_name, usage_month, used_before, admitted).

    Each error-free admitted run charges one request, so a source's admitted runs in a month are exactly the
    runs up to its L-th error-free run, where L = limit - base is what the month has left (base: the starting
    count when the control row belongs to that month, else 0). The replay therefore only needs the first
    ``limit`` error-free runs of each source and month, ranked by (start, run id): a top-k window that Spark
    trims map-side before the shuffle, so a source holding a large share of all runs never lands in one task.

    * refused runs: ``used_before`` is the limit (or the starting count when that is already over it);
    * an admitted error-free run of rank r: ``base + r - 1``;
    * an admitted failed run: ``base`` plus the error-free runs before it, counted by joining it with the at
      most ``limit`` ranked runs of its source and month.
    """
    state = current_watermarks(watermarks).select(
        "source_name", F.col("requests_used_this_month").alias("start_used"), F.col("usage_month").alias("start_month"))
    month = calendar.month_label(F.col("execution_start"))
    keyed = (runs.select("pipeline_run_id", "source_name", "execution_start", "error_text", month.alias("usage_month"))
             .join(state, "source_name", "left")
             .withColumn("registered", F.col("start_used").isNotNull())
             .withColumn("base", F.when(F.col("start_month") == F.col("usage_month"), F.col("start_used"))
                         .otherwise(F.lit(0)).cast("long"))
             .withColumn("left", F.lit(limit) - F.col("base")))
    group = ["source_name", "usage_month"]
    order = Window.partitionBy(*group).orderBy("execution_start", "pipeline_run_id")
    ranked = (keyed.filter(F.col("registered") & F.col("error_text").isNull())
              .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit)
              .select("pipeline_run_id", *group, "execution_start", "rank", "left"))
    cutoffs = ranked.filter(F.col("rank") == F.col("left")).select(
        *group, F.col("execution_start").alias("cut_start"), F.col("pipeline_run_id").alias("cut_id"))
    before_cut = (F.col("cut_start").isNull() | (F.col("execution_start") < F.col("cut_start"))
                  | ((F.col("execution_start") == F.col("cut_start")) & (F.col("pipeline_run_id") <= F.col("cut_id"))))
    decided = (keyed.join(cutoffs, group, "left")
               .join(ranked.select("pipeline_run_id", F.col("rank").alias("own_rank")), "pipeline_run_id", "left")
               .withColumn("admitted", F.col("registered") & (F.col("left") > 0) & before_cut))

    failed_admitted = decided.filter(F.col("admitted") & F.col("error_text").isNotNull()).select(
        "pipeline_run_id", *group, F.col("execution_start").alias("at"))
    earlier = ranked.select(*group, F.col("execution_start").alias("r_start"), F.col("pipeline_run_id").alias("r_id"))
    counted = (failed_admitted.join(earlier, group)
               .filter((F.col("r_start") < F.col("at"))
                       | ((F.col("r_start") == F.col("at")) & (F.col("r_id") < F.col("pipeline_run_id"))))
               .groupBy("pipeline_run_id").agg(F.count(F.lit(1)).alias("charged_before")))

    used = (F.when(~F.col("registered"), F.lit(0))
            .when(~F.col("admitted"), F.when(F.col("base") >= limit, F.col("base")).otherwise(F.lit(limit)))
            .when(F.col("error_text").isNull(), F.col("base") + F.col("own_rank") - 1)
            .otherwise(F.col("base") + F.coalesce("charged_before", F.lit(0))))
    return decided.join(counted, "pipeline_run_id", "left").select(
        "pipeline_run_id", "source_name", "usage_month", used.cast("long").alias("used_before"), "admitted")


def charged_runs(runs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Admitted runs without an error: each is charged one request."""
    return (runs.join(decisions.select("pipeline_run_id", "usage_month", "admitted"), "pipeline_run_id")
            .filter(F.col("admitted") & F.col("error_text").isNull())
            .select("pipeline_run_id", "source_name", "usage_month", "execution_start",
                    calendar.batch_label(F.col("execution_start")).alias("batch_id"), F.lit(1).alias("requests")))


def quota_usage(runs: DataFrame, watermarks: DataFrame, decisions: DataFrame | None = None) -> DataFrame:
    """Requests used per source and month with the month's last successful run and batch."""
    decisions = decisions if decisions is not None else quota_check(runs, watermarks)
    ledger = charged_runs(runs, decisions)
    monthly = ledger.groupBy("source_name", "usage_month").agg(
        F.sum("requests").alias("charged"),
        F.max_by(F.struct("execution_start", "batch_id"), F.struct("execution_start", "pipeline_run_id")).alias("last"))
    start = current_watermarks(watermarks).select(
        "source_name", "usage_month", F.col("requests_used_this_month").alias("start_used"),
        F.col("last_successful_run").alias("start_run"), F.col("last_batch_id").alias("start_batch"))
    registered = start.select("source_name")
    monthly = monthly.join(registered, "source_name", "left_semi")
    both = monthly.join(start, ["source_name", "usage_month"], "full")
    return both.select(
        "source_name", "usage_month",
        (F.coalesce("start_used", F.lit(0)) + F.coalesce("charged", F.lit(0))).cast("long").alias("requests_used"),
        F.coalesce(F.col("last.execution_start"), F.col("start_run")).alias("last_successful_run"),
        F.when(F.col("last").isNotNull(), F.col("last.batch_id")).otherwise(F.col("start_batch")).alias("last_batch_id"))


def quota_watermark_upsert(runs: DataFrame, watermarks: DataFrame, updated_at: dt.datetime | None = None,
                           decisions: DataFrame | None = None) -> DataFrame:
    """The control table after the runs, one row per registered source: updated in place or kept."""
    updated_at = updated_at or dt.datetime.now(dt.timezone.utc)
    decisions = decisions or quota_check(runs, watermarks)
    usage = quota_usage(runs, watermarks, decisions)
    admitted = decisions.filter("admitted").join(runs.select("pipeline_run_id", "execution_start"), "pipeline_run_id")
    latest_admitted = admitted.groupBy("source_name").agg(
        F.max_by("usage_month", F.struct("execution_start", "pipeline_run_id")).alias("new_month"))
    latest_charged = charged_runs(runs, decisions).groupBy("source_name").agg(
        F.max_by(F.struct("execution_start", "batch_id"), F.struct("execution_start", "pipeline_run_id"))
        .alias("charged"))
    current = current_watermarks(watermarks)
    merged = (current.join(latest_admitted, "source_name", "left").join(latest_charged, "source_name", "left")
              .join(usage.select("source_name", F.col("usage_month").alias("new_month"), "requests_used"),
                    ["source_name", "new_month"], "left"))
    changed = F.col("new_month").isNotNull()
    return merged.select(
        "source_name",
        F.when(changed, F.coalesce("requests_used", F.lit(0))).otherwise(F.col("requests_used_this_month"))
        .cast("long").alias("requests_used_this_month"),
        F.when(changed, F.col("new_month")).otherwise(F.col("usage_month")).alias("usage_month"),
        F.when(F.col("charged").isNotNull(), F.col("charged.execution_start")).otherwise(F.col("last_successful_run"))
        .alias("last_successful_run"),
        F.when(F.col("charged").isNotNull(), F.col("charged.batch_id")).otherwise(F.col("last_batch_id"))
        .alias("last_batch_id"),
        F.when(changed, F.lit(updated_at).cast("timestamp")).otherwise(F.col("updated_at")).alias("updated_at"))


def extracted_counts(pages: DataFrame) -> DataFrame:
    """Records in the data arrays of each run's loadable pages."""
    env = page_ops.with_envelope(pages).filter(F.col("loadable"))
    return env.groupBy("pipeline_run_id").agg(F.sum(F.size("data")).cast("long").alias("rows_extracted"))


def run_audit(runs: DataFrame, decisions: DataFrame, pages: DataFrame, raw_after: DataFrame) -> DataFrame:
    """One audit row per run: counts, status and failure reason."""
    loaded = raw_after.groupBy("pipeline_run_id").agg(F.count(F.lit(1)).alias("rows_loaded"))
    joined = (runs.join(decisions.select("pipeline_run_id", "admitted"), "pipeline_run_id", "left")
              .join(extracted_counts(pages), "pipeline_run_id", "left").join(loaded, "pipeline_run_id", "left"))
    skipped = ~F.coalesce(F.col("admitted"), F.lit(False))
    extracted = F.when(skipped, F.lit(0)).otherwise(F.coalesce("rows_extracted", F.lit(0))).cast("long")
    loaded_n = F.when(skipped, F.lit(0)).otherwise(F.coalesce("rows_loaded", F.lit(0))).cast("long")
    status = (F.when(skipped, F.lit("SKIPPED")).when(F.col("error_text").isNotNull(), F.lit("FAILED"))
              .otherwise(F.lit("SUCCESS")))
    reason = (F.when(skipped, F.lit(QUOTA_EXHAUSTED)).when(F.col("error_text").isNotNull(), F.col("error_text")))
    return joined.select(
        "pipeline_run_id", "execution_start", "execution_end", extracted.alias("rows_extracted"),
        loaded_n.alias("rows_loaded"), F.greatest(F.lit(0), extracted - loaded_n).cast("long").alias("rows_rejected"),
        status.alias("execution_status"), reason.alias("failure_reason"))


def run_history_daily(audit: DataFrame, runs: DataFrame) -> DataFrame:
    status = F.col("execution_status")
    return (audit.join(runs.select("pipeline_run_id", "source_name"), "pipeline_run_id")
            .groupBy("source_name", F.to_date("execution_start").alias("run_date"))
            .agg(F.count(F.lit(1)).alias("runs"), F.count_if(status == "SUCCESS").alias("succeeded"),
                 F.count_if(status == "FAILED").alias("failed"), F.count_if(status == "SKIPPED").alias("skipped"),
                 F.sum("rows_loaded").cast("long").alias("rows_loaded")))


def quota_refusals_monthly(runs: DataFrame, watermarks: DataFrame) -> DataFrame:
    decisions = quota_check(runs, watermarks)
    registered = current_watermarks(watermarks).select("source_name", F.lit(True).alias("registered"))
    joined = decisions.join(runs.select("pipeline_run_id", "execution_start"), "pipeline_run_id")
    agg = joined.groupBy("source_name", "usage_month").agg(
        F.count_if("admitted").alias("admitted"), F.count_if(~F.col("admitted")).alias("refused"),
        F.min(F.when(~F.col("admitted"), F.col("execution_start"))).alias("first_refused_at"))
    return agg.join(registered, "source_name", "left").select(
        "source_name", "usage_month", "admitted", "refused", "first_refused_at",
        F.coalesce("registered", F.lit(False)).alias("registered"))


def run_duration_stats(runs: DataFrame) -> DataFrame:
    seconds = calendar.seconds_between(F.col("execution_start"), F.col("execution_end"))
    return runs.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("runs"), F.count("execution_end").alias("ended_runs"),
        F.avg(seconds).alias("mean_seconds"), F.max(seconds).alias("max_seconds"),
        F.count_if(F.col("execution_end").isNull()).alias("open_runs"))


def stale_runs(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Runs that never recorded an end, with the raw rows they left."""
    open_runs = runs.filter(F.col("execution_end").isNull()).select("pipeline_run_id", "source_name", "execution_start")
    in_raw = raw.join(open_runs.select("pipeline_run_id"), "pipeline_run_id", "left_semi").groupBy(
        "pipeline_run_id").agg(F.count(F.lit(1)).alias("rows_in_raw"))
    return open_runs.join(in_raw, "pipeline_run_id", "left").select(
        "pipeline_run_id", "source_name", "execution_start", F.coalesce("rows_in_raw", F.lit(0)).alias("rows_in_raw"))


def retry_replacements(runs: DataFrame, watermarks: DataFrame, raw: DataFrame) -> DataFrame:
    """Batches written by several successful admitted runs, and the run whose rows survive."""
    decisions = quota_check(runs, watermarks)
    ok = (runs.join(decisions.select("pipeline_run_id", "admitted"), "pipeline_run_id")
          .filter(F.col("admitted") & F.col("error_text").isNull())
          .select("source_endpoint", calendar.batch_label(F.col("execution_start")).alias("batch_id")))
    multi = ok.groupBy("source_endpoint", "batch_id").agg(F.count(F.lit(1)).alias("runs")).filter(F.col("runs") > 1)
    survivors = raw.join(multi.select("source_endpoint", "batch_id"), ["source_endpoint", "batch_id"], "left_semi") \
        .groupBy("source_endpoint", "batch_id").agg(F.min("pipeline_run_id").alias("surviving_run_id"),
                                                    F.count(F.lit(1)).alias("surviving_rows"))
    return multi.join(survivors, ["source_endpoint", "batch_id"], "left").select(
        "source_endpoint", "batch_id", "runs", "surviving_run_id",
        F.coalesce("surviving_rows", F.lit(0)).alias("surviving_rows"))


def source_poll_regularity(runs: DataFrame, schedules: DataFrame) -> DataFrame:
    """Per source, the gaps between consecutive runs against the interval intended when the earlier run started.

    Schedule rows and runs are ordered on one time line, so each run sees the latest schedule before it.
    """
    intended = schedules.groupBy("source_name", F.col("valid_from").alias("at")).agg(F.min("interval_minutes").alias("interval"))
    events = intended.select("source_name", "at", F.lit("").alias("run"), F.struct("interval").alias("schedule")).unionByName(
        runs.select("source_name", F.col("execution_start").alias("at"), F.col("pipeline_run_id").alias("run"),
                    F.lit(None).cast("struct<interval: bigint>").alias("schedule")))
    in_time = Window.partitionBy("source_name").orderBy("at", "run")
    started = events.withColumn("minutes", F.last("schedule", ignorenulls=True).over(in_time)["interval"]).filter(F.col("schedule").isNull())
    gap = (F.unix_micros(F.lead("at").over(in_time)) - F.unix_micros("at")) / 60_000_000
    gaps = started.withColumn("gap", gap).withColumn("minutes", F.when(F.col("gap").isNotNull(), F.col("minutes")))
    return gaps.groupBy("source_name").agg(
        F.count("*").alias("runs"), F.min("gap").alias("min_gap_minutes"), F.median("gap").alias("median_gap_minutes"),
        F.max("gap").alias("max_gap_minutes"), F.count("minutes").alias("scheduled_gaps"),
        F.count_if(F.col("gap") > F.col("minutes")).alias("late_gaps"), F.avg(F.abs(F.col("gap") - F.col("minutes"))).alias("mean_abs_deviation_minutes"))
