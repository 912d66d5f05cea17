"""The scheduled refresh: quarantine bad records, rebuild the marts from the valid ones, check them, then publish.

Every refresh writes its marts to a folder of its own. Readers are sent there only once the assertions that hold a release
back have passed, so they never see marts that are half written or broken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.plans import checks, marts, quality, staging

#: Assertions that are reported but hold no release back: they speak of values that the feed sends, not of how marts are built.
REPORTED_ONLY = ("accepted_values_fact_flight_flight_status", "relationships_fact_flight_date_key")
RELEASE_SCHEMA = "release int, path string, published_at timestamp"


class Releases:
    """The marts under ``root``: numbered releases, of which the newest published one is current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/published"

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> Releases:
        """Start with nothing published."""
        releases = cls(spark, root)
        spark.createDataFrame([], RELEASE_SCHEMA).write.parquet(releases.log_path)
        return releases

    def published(self) -> DataFrame:
        return self.spark.read.schema(RELEASE_SCHEMA).parquet(self.log_path)

    def current(self) -> marts.StarSchema | None:
        """The marts that readers should use, or None if none has been published yet."""
        newest = self.published().orderBy(F.desc("release")).first()
        return marts.StarSchema(self.spark, newest.path) if newest else None

    def publish(self, release: int, star: marts.StarSchema) -> None:
        """Make a release current, and let the session's views of the marts read it."""
        row = self.spark.range(1).select(F.lit(release).alias("release"), F.lit(star.out_dir).alias("path"), F.current_timestamp().alias("published_at"))
        row.write.mode("append").parquet(self.log_path)
        for name in marts.MARTS:
            staging.publish_view(star.table(name), name)

    def refresh(self, raw: DataFrame, runs: DataFrame, release: int, as_of: Column | None = None,
                reported_only: tuple[str, ...] = REPORTED_ONLY) -> DataFrame:
        """Build, check and publish the marts of a raw table, and return the audit: one row per run.

        ``release`` is the caller's number for this refresh, larger than all before; a refresh that was stopped is run
        again under the same number. Rejected rows go to the release's quarantine with their reasons and reach no mart.
        If an assertion fails that is not ``reported_only``, the former release stays current.
        """
        star = marts.StarSchema(self.spark, f"{self.root}/release={release}")
        valid, rejected = quality.quarantine_split(raw, f"{star.out_dir}/checked/flights")
        marts.build_marts(valid, star, as_of)
        verdicts = marts.publish_table(checks.check_suite({name: star.table(name) for name in marts.MARTS}), f"{star.out_dir}/checks")
        audit = marts.publish_table(record_counts(runs, valid, rejected), f"{star.out_dir}/audit")
        if verdicts.filter(~F.col("passed") & ~F.col("test_name").isin(*reported_only)).isEmpty():
            self.publish(release, star)
        return audit


def record_counts(runs: DataFrame, valid: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per run: its raw rows, how many were rejected, how many staged, and how many the fact keeps."""
    parts = [runs.select("pipeline_run_id", F.lit(None).cast("string").alias("part")).distinct(),
             valid.select("pipeline_run_id", F.lit("staged").alias("part")),
             rejected.select("pipeline_run_id", F.lit("rejected").alias("part")),
             marts.fact_grain(valid).select("pipeline_run_id", F.lit("fact").alias("part"))]
    counts = parts[0].union(parts[1]).union(parts[2]).union(parts[3]).groupBy("pipeline_run_id").agg(
        *(F.count_if(F.col("part") == part).alias(part) for part in ("rejected", "staged", "fact")))
    return counts.select("pipeline_run_id", (F.col("rejected") + F.col("staged")).alias("rows_loaded"), F.col("rejected").alias("rows_rejected"),
                         F.col("staged").alias("rows_staged"), F.col("fact").alias("fact_rows"))
