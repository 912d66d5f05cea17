"""Session settings and storage locations shared by every job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "skymart.warehouse.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every model relies on: UTC session time and adaptive execution.

    Calendar labels (batch hours, months, date keys) are defined in UTC, so the session zone must be UTC
    whatever the cluster default is.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for written tables.

    ``skymart.warehouse.dir`` wins; otherwise the session's own ``spark.sql.warehouse.dir`` is used, which a
    cluster points at shared storage.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/skymart"
    return root.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session names none (a local session), one is set under the warehouse root so that
    iterative jobs can still cut their lineage with ``DataFrame.checkpoint``.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = warehouse_root(spark) + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(current)
    return current


def checkpointed(df: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint folder and read them from there, whichever executors are lost."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Like ``checkpointed``, but as a compressed table: long texts and lists take less disk, and later steps read only
    the columns that they need.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, so runs never overwrite tables another run still reads."""
    return f"{warehouse_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
