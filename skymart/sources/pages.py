"""Response pages of the landing zone.

A page body is a JSON envelope ``{"pagination": {...}, "data": [records]}``, or an error envelope, or nothing.
Each body is parsed once into a variant; the records are exploded from it and written back as JSON text, so
every key and value survives landing, including JSON nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_REASONS = ["http_error", "no_body", "bad_json", "no_data"]
ENVELOPE_COLUMNS = {"body", "parse_ok", "data", "declared_raw", "loadable"}


def body_variant(body: Column) -> Column:
    return F.try_parse_json(body)


def is_object(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.lit(False))


def data_array(v: Column) -> Column:
    """The ``data`` array of an envelope; NULL when absent or not an array."""
    return F.try_variant_get(v, "$.data", "array<variant>")


def with_envelope(pages: DataFrame) -> DataFrame:
    """Add ``parse_ok`` (an object parsed), ``data`` (the record array or NULL) and ``loadable``.

    Pages that already carry these columns are returned as they are, so a job can parse its pages once and
    hand the result to every step.
    """
    if "loadable" in pages.columns:
        return pages
    v = body_variant(F.col("body"))
    parsed = pages.withColumn("__v", v)
    ok = is_object(F.col("__v"))
    return (parsed.withColumn("parse_ok", ok)
            .withColumn("data", F.when(ok, data_array(F.col("__v"))))
            .withColumn("declared_raw", F.when(ok, F.try_variant_get("__v", "$.pagination.count", "decimal(38,6)")))
            .withColumn("loadable", (F.col("http_status") == 200) & F.col("data").isNotNull())
            .drop("__v"))


def page_count_check(pages: DataFrame) -> DataFrame:
    """Declared record count beside the actual one, for every page."""
    env = with_envelope(pages)
    declared = F.col("declared_raw")
    declared_int = F.when(declared == F.floor(declared), declared.try_cast("int"))
    actual = F.size("data")
    return env.select(
        "page_id", "http_status", "parse_ok", declared_int.alias("declared_count"),
        F.when(F.col("data").isNotNull(), actual).alias("actual_count"),
    ).withColumn("count_mismatch", F.col("declared_count") != F.col("actual_count"))


def page_validation(pages: DataFrame) -> DataFrame:
    """Pages that cannot be loaded, each with the first reason that applies."""
    env = with_envelope(pages)
    reason = (F.when(F.col("http_status") != 200, F.lit("http_error"))
              .when(F.col("body").isNull(), F.lit("no_body"))
              .when(~F.col("parse_ok"), F.lit("bad_json"))
              .when(F.col("data").isNull(), F.lit("no_data")))
    return (env.filter(~F.col("loadable"))
            .select("page_id", "pipeline_run_id", "source_endpoint", "http_status", reason.alias("reason")))


def element_texts(body: Column) -> Column:
    """The ``data`` elements as the JSON text they were sent as.

    Reading an element with a string schema copies its JSON text as written, so numbers such as ``9823.0``
    and key order survive; the variant is only used to tell objects and arrays from scalars.
    """
    return F.from_json(body, "data array<string>").getField("data")


def page_unnest(pages: DataFrame, loadable_only: bool = False) -> DataFrame:
    """One row per element of each page's ``data`` array: position and the element as JSON text.

    Objects and arrays keep their original text; scalar elements (which a string schema would unquote) are
    written from the variant, so ``"x"`` stays a JSON string and ``null`` stays JSON null.
    """
    env = with_envelope(pages)
    if loadable_only:
        env = env.filter(F.col("loadable"))
    kept = [c for c in pages.columns if c not in ENVELOPE_COLUMNS]
    paired = F.arrays_zip(F.col("data").alias("v"), element_texts(F.col("body")).alias("t"))
    exploded = env.select(*kept, F.posexplode(paired).alias("position", "element"))
    v, t = F.col("element.v"), F.col("element.t")
    nested = F.try_variant_get(v, "$", "map<string,variant>").isNotNull() | F.try_variant_get(
        v, "$", "array<variant>").isNotNull()
    return exploded.select(*kept, "position", F.when(nested, t).otherwise(F.to_json(v)).alias("record"))
