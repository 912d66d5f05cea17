"""Landing landing-zone pages as a stream, with the same final raw table as the batch ingestion job.

Each micro-batch of page files is processed in ``foreachBatch``:

1. unloadable pages are written to the page quarantine;
2. the runs owning loadable pages and the records of those pages are stored under the micro-batch's epoch,
   both partitioned by batch day so later micro-batches read only the days they touch;
3. for every batch the micro-batch touched, the winning run is chosen again from all owners seen so far
   (latest ``execution_start``, then run id), and the batch's rows in the raw table are replaced with
   that run's stored records, so the latest run wins whatever order the files arrive in.

A later micro-batch can replace a run that an earlier one landed, so the audit is written once the stream is
consumed, for all runs, from the final raw table.

Every write of an epoch overwrites that epoch's folders, so replaying an epoch after a restart produces the
same files again: no record is landed twice or lost.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.operators.dedup import keep_first
from skymart.plans import control
from skymart.sources import landing
from skymart.sources import pages as page_ops
from skymart.sources.tables import PAGE_COLUMNS
from skymart.streaming.sources import file_stream, run_to_end

PAGE_STREAM_SCHEMA = ("page_id bigint, pipeline_run_id string, source_endpoint string, fetched_at timestamp, "
                      "request_offset int, request_limit int, http_status int, body string")


def page_stream(spark: SparkSession, directory: str, glob: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    return file_stream(spark, directory, glob, PAGE_STREAM_SCHEMA, max_files_per_trigger).select(*PAGE_COLUMNS)


class StreamingIngestion:
    """Streaming landing into a raw table at ``root``/raw; progress is kept in ``root``/_checkpoint."""

    def __init__(self, spark: SparkSession, root: str, runs: DataFrame, watermarks: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw_path = f"{self.root}/raw/flights_raw"
        self.runs = runs
        self.watermarks = watermarks
        self.owners_path = f"{self.root}/landing/owners"
        self.records_path = f"{self.root}/landing/records"
        self.decisions_path = f"{self.root}/control/decisions"
        self.audit_path = f"{self.root}/audit_logs/pipeline_runs"
        self._decisions: DataFrame | None = None

    def decisions(self) -> DataFrame:
        """The quota replay over the run log, computed once per stream run and read by every micro-batch."""
        if self._decisions is None:
            control.quota_check(self.runs, self.watermarks).write.mode("overwrite").parquet(self.decisions_path)
            self._decisions = self.spark.read.parquet(self.decisions_path)
        return self._decisions

    def start_from(self, raw: DataFrame) -> None:
        """Write the starting raw table (before any page is consumed)."""
        landing.write_raw_table(raw, self.raw_path)

    def process(self, pages: DataFrame, epoch_id: int) -> None:
        spark, epoch = self.spark, f"epoch={epoch_id}"
        pages = page_ops.with_envelope(pages).persist()
        page_ops.page_validation(pages).write.mode("overwrite").parquet(f"{self.root}/quarantine/pages/{epoch}")
        loadable = page_ops.with_envelope(pages).filter("loadable").select("pipeline_run_id").distinct()
        owners = landing.run_batches(self.runs).join(loadable, "pipeline_run_id").select(
            F.col("run_endpoint").alias("source_endpoint"), "batch_id", "pipeline_run_id", "execution_start")
        owners = owners.withColumn("batch_day", landing.batch_day())
        owners.hint("rebalance", "batch_day").write.mode("overwrite").partitionBy("batch_day").parquet(
            f"{self.owners_path}/{epoch}")
        landed = landing.raw_land(pages, self.runs, dt.datetime.now(dt.timezone.utc), salt=f"{self.root}|{epoch_id}")
        landed = landed.withColumn("batch_day", landing.batch_day())
        landed.hint("rebalance", "batch_day").write.mode("overwrite").partitionBy("batch_day").parquet(f"{self.records_path}/{epoch}")

        owner_schema = ("source_endpoint string, batch_id string, pipeline_run_id string, "
                        "execution_start timestamp, epoch int, batch_day string")
        touched = (spark.read.schema(owner_schema).option("basePath", self.owners_path)
                   .parquet(f"{self.owners_path}/{epoch}").select(*landing.BATCH).distinct())
        in_touched_days = landing.in_touched(touched)
        all_owners = spark.read.schema(owner_schema).option("basePath", self.owners_path).parquet(self.owners_path)
        candidates = all_owners.filter(in_touched_days).join(touched, landing.BATCH, "left_semi")
        winners = keep_first(candidates, landing.BATCH,
                                     [F.col("execution_start").desc(), F.col("pipeline_run_id").desc()]).select(
            *landing.BATCH, F.col("pipeline_run_id").alias("winning_run_id"))
        records = spark.read.schema(landing.RAW_SCHEMA + ", epoch int, batch_day string").option("basePath", self.records_path).parquet(
            self.records_path)
        new_rows = records.filter(in_touched_days).join(winners, landing.BATCH).filter(
            F.col("pipeline_run_id") == F.col("winning_run_id")).select(*landing.RAW_COLUMNS)
        landing.replace_batches(spark, self.raw_path, new_rows, winners)

        pages.unpersist()

    def audit(self, pages: DataFrame) -> DataFrame:
        """One row for every run, from all pages and the raw table as it stands, whatever order they came in."""
        audit = control.run_audit(self.runs, self.decisions(), pages, landing.read_raw_table(self.spark, self.raw_path))
        audit.write.mode("overwrite").parquet(self.audit_path)
        return self.spark.read.parquet(self.audit_path)

    def run(self, pages_stream: DataFrame, pages: DataFrame | None = None) -> DataFrame:
        """Consume the stream and return the raw table; ``pages``, the same pages as a table, are then audited."""
        run_to_end(pages_stream.writeStream.foreachBatch(self.process), f"{self.root}/_checkpoint")
        if pages is not None:
            self.audit(pages)
        return landing.read_raw_table(self.spark, self.raw_path)
