"""Landing records into the raw table and replacing whole batches idempotently.

The raw table is Parquet partitioned by batch day and by a bucket of source endpoints, so a load rewrites only the
buckets that hold the batches it touches (dynamic partition overwrite) and leaves the files of all others alone. A table
gains a few files a day; with one per hour and bucket, opening and committing files would take longer than their rows.
Each rewritten bucket gets a marker row (``raw_id`` NULL), which ``read_raw_table`` drops, because an overwrite with no
rows would leave the old partition in place.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skymart.functions import calendar
from skymart.sources import pages as page_ops
from skymart.sources.tables import RAW_COLUMNS

BATCH = ["source_endpoint", "batch_id"]
#: Source buckets of a day. All raw tables share the number: a table written with another one must be rewritten.
SOURCE_BUCKETS = 4
PARTITION = ["batch_day", "source_bucket"]
RAW_SCHEMA = ("raw_id string, source_endpoint string, batch_id string, pipeline_run_id string, "
              "ingestion_timestamp timestamp, raw_payload string")
STORED_SCHEMA = f"{RAW_SCHEMA}, batch_day string, source_bucket int"


def row_uuid(salt: str, *parts: Column) -> Column:
    """A lowercase 36-character UUID derived from ``salt`` and ``parts``.

    Ids are fresh for every load (the salt is new per load) yet deterministic within it, so a task that is
    retried after an executor loss writes the same ids again instead of new ones.
    """
    h = F.md5(F.concat_ws("|", F.lit(salt), *[p.cast("string") for p in parts]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("4"), F.substring(h, 14, 3)),
                       F.concat(F.lit("a"), F.substring(h, 18, 3)), F.substring(h, 21, 12))


def run_batches(runs: DataFrame) -> DataFrame:
    """Each run's batch label: the UTC hour its execution started."""
    return runs.select("pipeline_run_id", "source_name", F.col("source_endpoint").alias("run_endpoint"),
                       "execution_start", calendar.batch_label(F.col("execution_start")).alias("batch_id"))


def raw_land(pages: DataFrame, runs: DataFrame, load_time: dt.datetime | None = None,
             salt: str | None = None) -> DataFrame:
    """Records of loadable pages wrapped with row id, endpoint, batch, run and load time."""
    load_time = load_time or dt.datetime.now(dt.timezone.utc)
    salt = salt or uuid.uuid4().hex
    records = page_ops.page_unnest(pages, loadable_only=True)
    batches = run_batches(runs).select("pipeline_run_id", "batch_id")
    joined = records.join(batches, "pipeline_run_id", "left")
    return joined.select(
        row_uuid(salt, F.col("page_id"), F.col("position")).alias("raw_id"),
        "source_endpoint", "batch_id", "pipeline_run_id",
        F.lit(load_time).cast("timestamp").alias("ingestion_timestamp"),
        F.col("record").alias("raw_payload"))


def batch_winners(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Touched batches and the run whose records replace each: the latest run owning a loadable page."""
    owners = page_ops.with_envelope(pages).filter(F.col("loadable")).select("pipeline_run_id").distinct()
    candidates = run_batches(runs).join(owners, "pipeline_run_id", "inner").select(
        F.col("run_endpoint").alias("source_endpoint"), "batch_id", "pipeline_run_id", "execution_start")
    order = Window.partitionBy(*BATCH).orderBy(F.col("execution_start").desc(), F.col("pipeline_run_id").desc())
    return (candidates.withColumn("__rank", F.row_number().over(order)).filter(F.col("__rank") == 1)
            .select(*BATCH, F.col("pipeline_run_id").alias("winning_run_id")))


def winning_rows(landed: DataFrame, winners: DataFrame) -> DataFrame:
    """The landed rows that replace their batches: those of each batch's winning run."""
    return landed.join(winners, BATCH, "inner").filter(F.col("pipeline_run_id") == F.col("winning_run_id")).select(*RAW_COLUMNS)


def replacement(raw: DataFrame, landed: DataFrame, winners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(untouched rows of ``raw``, new rows of the winning runs) for a batch replacement.

    The touched batches are one row per batch of the landing; adaptive execution broadcasts them when small.
    """
    kept = raw.join(winners.select(*BATCH), BATCH, "left_anti")
    return kept, winning_rows(landed, winners)


def replaced_raw(raw: DataFrame, pages: DataFrame, runs: DataFrame, load_time: dt.datetime | None = None
                 ) -> DataFrame:
    """The raw table after landing ``pages``: touched batches replaced, every other row untouched."""
    landed = raw_land(pages, runs, load_time)
    kept, new = replacement(raw.select(*RAW_COLUMNS), landed, batch_winners(pages, runs))
    return kept.unionByName(new)


def batch_replace_report(raw: DataFrame, pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Per touched batch: rows removed from the raw table and rows inserted by the winning run."""
    winners = batch_winners(pages, runs)
    landed = raw_land(pages, runs)
    _, new = replacement(raw.select(*RAW_COLUMNS), landed, winners)
    removed = raw.join(winners.select(*BATCH), BATCH, "inner").groupBy(*BATCH).agg(
        F.count(F.lit(1)).alias("rows_removed"))
    inserted = new.groupBy(*BATCH).agg(F.count(F.lit(1)).alias("rows_inserted"))
    return (winners.select(*BATCH).join(removed, BATCH, "left").join(inserted, BATCH, "left")
            .select(*BATCH, F.coalesce("rows_removed", F.lit(0)).alias("rows_removed"),
                    F.coalesce("rows_inserted", F.lit(0)).alias("rows_inserted")))


# --- the stored raw table ----------------------------------------------------------------------------------

def read_raw_table(spark: SparkSession, path: str, batches: DataFrame | None = None) -> DataFrame:
    """The stored raw table, without empty-batch markers; with ``batches``, only the rows of their hours."""
    stored = spark.read.schema(STORED_SCHEMA).option("basePath", path).parquet(path).filter(F.col("raw_id").isNotNull())
    if batches is not None:
        stored = stored.filter(in_touched(batches, batch_day(), "batch_id"))
    return stored.select(*RAW_COLUMNS)


def batch_day() -> Column:
    """The day of a batch label, such as batch_20260624 of batch_20260624_12."""
    return F.substring("batch_id", 1, len("batch_yyyyMMdd")).alias("batch_day")


def source_bucket() -> Column:
    return F.pmod(F.xxhash64("source_endpoint"), F.lit(SOURCE_BUCKETS)).cast("int").alias("source_bucket")


def _write(df: DataFrame, path: str, mode: str) -> None:
    """Write rows to their partitions, few files each; a partition with many rows is split over several tasks."""
    (df.hint("rebalance", *PARTITION).write.mode("overwrite").option("partitionOverwriteMode", mode)
     .partitionBy(*PARTITION).parquet(path))


def write_raw_table(df: DataFrame, path: str) -> None:
    """Write a whole raw table."""
    _write(df.select(*RAW_COLUMNS, batch_day(), source_bucket()), path, "static")


def _markers(touched: DataFrame) -> DataFrame:
    empty = [F.lit(None).cast("timestamp" if c == "ingestion_timestamp" else "string").alias(c) for c in RAW_COLUMNS]
    return touched.select(*empty, *PARTITION)


def in_touched(batches: DataFrame, *columns: Column | str) -> Column:
    """A filter for rows whose partition ``columns``, the batch day unless told otherwise, have values of these batches.

    The values are looked up first, so that a scan knows them when it is planned and opens only those partitions. A table
    gains one day or 24 hours a day and has a fixed number of source buckets, however much it holds.
    """
    touched = batches.select(*(columns or [batch_day()])).distinct()
    rows = touched.collect()
    return reduce(and_, (F.col(name).isin(sorted({row[name] for row in rows})) for name in touched.columns))


def replace_batches(spark: SparkSession, path: str, new_rows: DataFrame, winners: DataFrame) -> None:
    """Rewrite exactly the partitions of the touched batches: other sources' rows stay, touched batches are replaced.

    One job reads the touched partitions, drops the touched batches, adds the new rows and a marker row for each
    partition, and swaps the partitions in with dynamic partition overwrite, which stages its output and replaces them
    only when the job commits, so the read sees the old files throughout.
    """
    touched = winners.select(batch_day(), source_bucket()).distinct()
    stored = (spark.read.schema(STORED_SCHEMA).parquet(path)
              .filter(in_touched(touched, *PARTITION) & F.col("raw_id").isNotNull()))
    kept = stored.join(touched, PARTITION, "left_semi").join(winners.select(*BATCH), BATCH, "left_anti")
    _write(kept.unionByName(new_rows.select(*RAW_COLUMNS, batch_day(), source_bucket())).unionByName(_markers(touched)), path, "dynamic")
