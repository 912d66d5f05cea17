"""Keyed result tables maintained from a stream by merging each micro-batch.

Every micro-batch first writes its compact rows to an epoch folder of a history store (overwriting that
folder, so a replayed epoch after a restart writes the same data again instead of adding it twice). The
result rows of the keys the micro-batch touched are then recomputed from the whole history of those keys,
so the table is exact whatever the arrival order or the micro-batch split. Both the store and the table are
partitioned by a coarse column (a date), and only the partitions the micro-batch touched are read and
rewritten; dynamic partition overwrite stages its output and swaps partitions at commit, so the job may read
the partitions it replaces.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

KEY = "__key"
PART = "__part"
NULL_MARK = "\u0000"
NO_PART = "none"


def key_of(cols: Sequence[str]) -> Column:
    """One text key for a tuple of columns in which NULL and '' stay different."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit(NULL_MARK)) for c in cols])


class KeyedTable:
    """A table with one row per key, merged from micro-batches through an epoch-keyed history store."""

    def __init__(self, spark: SparkSession, root: str, key_cols: Sequence[str], part_col: str,
                 compute: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key_cols = list(key_cols)
        self.part_col = part_col
        self.compute = compute
        self.store = f"{self.root}/history"
        self.table = f"{self.root}/table"
        self.table_schema: StructType | None = None

    def _read_table(self) -> DataFrame | None:
        try:
            reader = self.spark.read
            if self.table_schema is not None:
                reader = reader.schema(self.table_schema)
            return reader.parquet(self.table)
        except AnalysisException:
            return None

    def _part(self) -> Column:
        """Partition value: the coarse column as text behind a letter, so reading it back never infers a type."""
        return F.concat(F.lit("p"), F.coalesce(F.col(self.part_col).cast("string"), F.lit(NO_PART)))

    def merge(self, rows: DataFrame, epoch_id: int) -> None:
        """Add one micro-batch: store its rows under its epoch, then rewrite the rows of the keys it touched.

        Store and table are partitioned by the text of the coarse column. The partitions that the micro-batch touched
        are looked up first, so that only those are opened, however long the history has grown.
        """
        spark = self.spark
        keyed = rows.withColumn(KEY, key_of(self.key_cols)).withColumn(PART, self._part())
        epoch_dir = f"{self.store}/epoch={epoch_id}"
        keyed.hint("rebalance", PART).write.mode("overwrite").partitionBy(PART).parquet(epoch_dir)
        store_schema = StructType(keyed.schema.fields + [StructField("epoch", IntegerType())])
        batch = spark.read.schema(keyed.schema).parquet(epoch_dir)
        keys = batch.select(KEY, PART).distinct()
        touched = F.col(PART).isin([row[PART] for row in batch.select(PART).distinct().collect()])
        history = spark.read.schema(store_schema).option("basePath", self.store).parquet(self.store).drop("epoch").filter(touched)
        fresh = (self.compute(history.join(keys, [KEY, PART], "left_semi").drop(PART))
                 .withColumn(KEY, key_of(self.key_cols)).withColumn(PART, self._part()))
        current = self._read_table()
        if current is not None:
            kept = current.filter(touched).join(keys.select(KEY), KEY, "left_anti")
            merged = kept.unionByName(fresh.select(*current.columns))
        else:
            merged = fresh
        (merged.hint("rebalance", PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PART).parquet(self.table))
        if self.table_schema is None:
            self.table_schema = StructType([f for f in merged.schema.fields if f.name != PART]
                                           + [StructField(PART, StringType())])

    def read(self) -> DataFrame:
        table = self._read_table()
        return table.drop(KEY, PART)
