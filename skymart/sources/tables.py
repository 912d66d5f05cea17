"""Reading the input tables of the feed.

Every table is one Parquet dataset named after the table inside a data folder. Readers select columns
explicitly so that scans read only what a model needs (column pruning reaches ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_COLUMNS = ["raw_id", "source_endpoint", "batch_id", "pipeline_run_id", "ingestion_timestamp", "raw_payload"]
PAGE_COLUMNS = ["page_id", "pipeline_run_id", "source_endpoint", "fetched_at", "request_offset", "request_limit",
                "http_status", "body"]
RUN_COLUMNS = ["pipeline_run_id", "source_name", "source_endpoint", "execution_start", "execution_end", "error_text"]
WATERMARK_COLUMNS = ["source_name", "requests_used_this_month", "usage_month", "last_successful_run",
                     "last_batch_id", "updated_at"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Give a scan at least as many partitions as the session has cores.

    JSON parsing is the heavy step of most jobs; a small table stored as one Parquet row group arrives as a
    single split and would be parsed by one task. A large table already arrives in many splits and is
    returned unchanged, so no shuffle is added where the data is big.
    """
    try:
        target = partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except (AttributeError, NotImplementedError):
        return df
    if current < target:
        return df.repartition(target)
    return df


def raw_flights(spark: SparkSession, data_dir: str, name: str = "raw_flights") -> DataFrame:
    """Landed records: one row per inserted record, payload kept as JSON text."""
    return spread(read_table(spark, data_dir, name).select(*RAW_COLUMNS))


def api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response pages waiting in the landing zone, one row per page."""
    return spread(read_table(spark, data_dir, "api_pages").select(*PAGE_COLUMNS))


def extraction_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log: one row per scheduled extraction attempt."""
    return read_table(spark, data_dir, "extraction_runs").select(*RUN_COLUMNS)


def quota_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quota control state per registered source, as it stood before the runs."""
    return read_table(spark, data_dir, "quota_watermarks").select(*WATERMARK_COLUMNS)
