"""The ingestion job and the tables that it carries from one load to the next.

A load lands the response pages of extraction runs into the raw table, decides the runs against the monthly quota,
charges them and logs each of them once. The control tables are partitioned by load, and the log is written last: a run
is done when it is in the log. So a load that was stopped half-way is simply started again and writes the same
partitions, and a load whose runs are all in the log changes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.plans import control
from skymart.sources import landing, pages as page_ops

LOG_SCHEMA = ("pipeline_run_id string, source_name string, execution_start timestamp, execution_end timestamp, rows_extracted bigint,"
              " rows_loaded bigint, rows_rejected bigint, execution_status string, failure_reason string")
LEDGER_SCHEMA = "pipeline_run_id string, source_name string, usage_month string, execution_start timestamp, batch_id string, requests int"
AUDIT_COLUMNS = ["pipeline_run_id", "execution_start", "execution_end", "rows_extracted", "rows_loaded", "rows_rejected",
                 "execution_status", "failure_reason"]


class Ingestion:
    """The ingestion tables under ``root``: raw table, page quarantine, quota control table, usage ledger and audit log.

    ``create`` starts them; later sessions open them with the same ``root``. One load may run at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw_path = f"{self.root}/raw/flights_raw"
        self.log_path = f"{self.root}/audit_logs/pipeline_runs"
        self.ledger_path = f"{self.root}/control/usage_ledger"
        self.watermarks_path = f"{self.root}/control/watermarks"
        self.quarantine_path = f"{self.root}/quarantine/pages"

    @classmethod
    def create(cls, spark: SparkSession, root: str, raw: DataFrame, watermarks: DataFrame) -> Ingestion:
        """Start from the rows of a raw table and of a control table, with nothing logged or charged yet."""
        state = cls(spark, root)
        landing.write_raw_table(raw, state.raw_path)
        state._write(control.current_watermarks(watermarks), state.watermarks_path, 0)
        state._write(spark.createDataFrame([], LEDGER_SCHEMA), state.ledger_path, 0)
        state._write(spark.createDataFrame([], LOG_SCHEMA), state.log_path, 0)
        return state

    def _write(self, df: DataFrame, path: str, load: int) -> DataFrame:
        """Write one load's part of a table, in place of what a stopped attempt at the same load left there."""
        df.write.mode("overwrite").parquet(f"{path}/load={load}")
        return self.spark.read.schema(df.schema).parquet(f"{path}/load={load}")

    def raw(self) -> DataFrame:
        return landing.read_raw_table(self.spark, self.raw_path)

    def log(self) -> DataFrame:
        """One row per run ever decided, with its source and the number of its load."""
        return self.spark.read.schema(f"{LOG_SCHEMA}, load int").parquet(self.log_path)

    def last_load(self) -> int:
        """The number of the last load that was completed; 0 before the first."""
        return self.log().agg(F.max("load")).first()[0] or 0

    def ledger(self) -> DataFrame:
        """One row per request charged by a completed load."""
        stored = self.spark.read.schema(f"{LEDGER_SCHEMA}, load int").parquet(self.ledger_path)
        return stored.filter(F.col("load") <= self.last_load())

    def watermarks(self) -> DataFrame:
        """The quota control table as the last completed load left it, one row per registered source."""
        return self.spark.read.parquet(f"{self.watermarks_path}/load={self.last_load()}")

    def load(self, pages: DataFrame, runs: DataFrame) -> int:
        """Land the pages of those ``runs`` that are not in the log yet, and return the number of the last load.

        Pages of logged runs are left out; unloadable pages go to the quarantine with their reason.
        """
        last = self.last_load()
        done = self.log().select("pipeline_run_id")
        number = last + 1
        runs = self._write(runs.join(done, "pipeline_run_id", "left_anti"), f"{self.root}/landing/runs", number)
        if runs.isEmpty():
            return last
        envelopes = page_ops.with_envelope(pages.join(done, "pipeline_run_id", "left_anti")).persist(StorageLevel.MEMORY_AND_DISK)
        watermarks = self.watermarks()
        decisions = self._write(control.quota_check(runs, watermarks), f"{self.root}/control/decisions", number)
        self._write(page_ops.page_validation(envelopes), self.quarantine_path, number)
        winners = self._write(landing.batch_winners(envelopes, runs), f"{self.root}/landing/batches", number)
        landing.replace_batches(self.spark, self.raw_path, landing.winning_rows(landing.raw_land(envelopes, runs), winners), winners)
        self._write(control.charged_runs(runs, decisions), self.ledger_path, number)
        self._write(control.quota_watermark_upsert(runs, watermarks, decisions=decisions), self.watermarks_path, number)
        own_hours = landing.read_raw_table(self.spark, self.raw_path, landing.run_batches(runs))
        audit = control.run_audit(runs, decisions, envelopes, own_hours)
        named = audit.join(runs.select("pipeline_run_id", "source_name"), "pipeline_run_id")
        self._write(named.select("pipeline_run_id", "source_name", *AUDIT_COLUMNS[1:]), self.log_path, number)
        envelopes.unpersist()
        return number


def source_usage(state: Ingestion, sources: DataFrame) -> DataFrame:
    """Per source, what the log and the control table say: runs, skipped runs, loaded rows, and requests of the month."""
    logged = state.log().groupBy("source_name").agg(
        F.count("*").alias("logged_runs"), F.count_if(F.col("execution_status") == "SKIPPED").alias("skipped_runs"),
        F.sum("rows_loaded").alias("loaded_rows"))
    usage = state.watermarks().select("source_name", "requests_used_this_month", "usage_month")
    return (sources.join(logged, "source_name", "left").join(usage, "source_name", "left")
            .fillna(0, ["logged_runs", "skipped_runs", "loaded_rows"]))
