"""Quality of the raw feed: quarantine rules, duplicate rows, key inventory, defect and freshness profiles."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skymart import session
from skymart.functions import calendar, payload
from skymart.plans import staging

TIME_KEYS = ["scheduled", "estimated", "actual"]


def _unreadable(path: str, column: str) -> Column:
    """Whether the record has a text at ``path`` that its staged column could not take."""
    return payload.recorded_text(path).isNotNull() & F.col(column).isNull()


def rejection_reasons() -> Column:
    """The failed rule codes of one flattened record, in rule order; an empty array for a valid record."""
    rules = [
        ("missing_flight_date", payload.recorded_text("$.flight_date").isNull()),
        ("bad_flight_date", _unreadable("$.flight_date", "flight_date")),
        ("missing_departure_airport", F.col("departure_airport_iata").isNull()),
        ("missing_arrival_airport", F.col("arrival_airport_iata").isNull()),
        ("bad_delay", _any([~payload.recorded_text(f"$.{s}.delay").rlike(payload.NUMBER_PATTERN) for s in payload.SIDES])),
        ("bad_timestamp", _any([_unreadable(f"$.{s}.{k}", f"{s}_{k}") for s in payload.SIDES for k in TIME_KEYS])),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in rules]))


def _any(conds: list[Column]) -> Column:
    """Whether any condition holds; one that is null does not."""
    return reduce(or_, (F.coalesce(c, F.lit(False)) for c in conds))


def with_reasons(raw: DataFrame) -> DataFrame:
    """The flattened feed with all extra columns, and for each record its ``reasons`` and ``raw_payload``."""
    flat = staging.flatten(raw, keep_extras=True, more=(F.col(payload.RECORD), F.col("raw_payload")))
    return flat.withColumn("reasons", rejection_reasons()).drop(payload.RECORD)


def quarantine_split(raw: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (valid, rejected), flattened, in one pass; rejected rows also carry raw_payload and ``reasons``.

    The valid side is a staging table with all extra columns, as ``staging.flatten`` makes it. Every row is parsed once
    and written once under ``path``, partitioned by a ``rejected`` flag, and only rejected rows keep their payload. The
    sides are then read back by partition: filtering on the computed reasons instead would let the optimizer push the
    filter below the parse and repeat the JSON parse inside the predicate.
    """
    rejected = F.size("reasons") > 0
    checked = with_reasons(raw).withColumn("raw_payload", F.when(rejected, F.col("raw_payload"))).withColumn("rejected", rejected)
    checked.write.mode("overwrite").partitionBy("rejected").parquet(path)
    stored = raw.sparkSession.read.schema(checked.schema).parquet(path)
    return (stored.filter(~F.col("rejected")).drop("reasons", "raw_payload", "rejected"),
            stored.filter("rejected").drop("rejected"))


def raw_exact_duplicates(raw: DataFrame) -> DataFrame:
    """raw_id values stored more than once (double writes), with their batch and number of copies."""
    return (raw.groupBy("raw_id").agg(F.min("batch_id").alias("batch_id"), F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def _as_object(c: Column) -> Column:
    return F.try_variant_get(c, "$", "map<string,variant>")


DEEPER = "\u0000deeper"


def payload_key_inventory(raw: DataFrame, depth: int = 8) -> DataFrame:
    """Every dotted key path of the payloads, descending into objects only, with presence and null counts.

    One pass: each record is parsed once and its objects are unfolded level by level with chained
    ``posexplode_outer`` generators in the same stage, so every row of the result stands for one deepest
    path. A path of level k is counted on the rows whose deeper positions are all first or absent, so each
    occurrence counts once. Paths are then aggregated with partial aggregation. Objects still nested below
    ``depth`` are counted under a marker path; if any exist, the pass is repeated with twice the depth.
    """
    session.checkpoint_dir(raw.sparkSession)
    df = payload.with_variant(raw).select(F.col(payload.VARIANT).alias("v0"))
    for k in range(1, depth + 1):
        df = df.select("*", F.posexplode_outer(_as_object(F.col(f"v{k - 1}"))).alias(f"pos{k}", f"key{k}", f"v{k}"))
    entries = []
    for k in range(1, depth + 1):
        deeper_first = [F.coalesce(F.col(f"pos{j}") == 0, F.lit(True)) for j in range(k + 1, depth + 1)]
        once = F.col(f"key{k}").isNotNull()
        for cond in deeper_first:
            once = once & cond
        entries.append(F.when(once, F.struct(F.concat_ws(".", *[F.col(f"key{j}") for j in range(1, k + 1)]).alias("path"),
                                             F.is_variant_null(F.col(f"v{k}")).alias("is_null"))))
    entries.append(F.when(_as_object(F.col(f"v{depth}")).isNotNull(),
                          F.struct(F.lit(DEEPER).alias("path"), F.lit(False).alias("is_null"))))
    counted = (df.select(F.explode(F.array_compact(F.array(*entries))).alias("e"))
               .groupBy(F.col("e.path").alias("key_path"))
               .agg(F.count(F.lit(1)).alias("rows_present"), F.count_if(F.col("e.is_null")).alias("rows_null"))
               .checkpoint(eager=True))
    if not counted.filter(F.col("key_path") == DEEPER).isEmpty():
        return payload_key_inventory(raw, depth * 2)
    return counted.select("key_path", "rows_present", "rows_null",
                          F.col("key_path").isin(*payload.MODELLED_PATHS).alias("is_modelled"))


def _is_offset(tz: Column) -> Column:
    return tz.startswith("+") | tz.startswith("-")


def source_quality_profile(flat_raw: DataFrame) -> DataFrame:
    """Known source defects counted per landed batch (source_endpoint, batch_id), every row counted."""
    flat_raw = payload.with_variant(flat_raw)
    v = F.col(payload.VARIANT)
    dep_tz, arr_tz = payload.text_at(v, "$.departure.timezone"), payload.text_at(v, "$.arrival.timezone")
    dep_s, arr_s = payload.instant_at(v, "$.departure.scheduled"), payload.instant_at(v, "$.arrival.scheduled")
    aircraft = F.variant_get(v, "$.aircraft", "variant")
    flags = flat_raw.select(
        "source_endpoint", "batch_id",
        (payload.text_at(v, "$.airline.name") == F.lit(payload.EMPTY_NAME_SENTINEL)).alias("sentinel_name"),
        payload.text_at(v, "$.flight_status").isNull().alias("null_status"),
        (_is_offset(dep_tz) | _is_offset(arr_tz)).alias("offset_zone"),
        payload.is_object_at(v, payload.CODESHARE_PATH).alias("codeshare_listing"),
        (arr_s < dep_s).alias("arrival_before_departure"),
        (aircraft.isNull() | F.is_variant_null(aircraft)).alias("missing_aircraft"),
    )
    counted = ["sentinel_name", "null_status", "offset_zone", "codeshare_listing", "arrival_before_departure",
               "missing_aircraft"]
    return flags.groupBy("source_endpoint", "batch_id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c)).alias(c) for c in counted])


def source_freshness(raw: DataFrame, as_of: dt.datetime, max_age: dt.timedelta) -> DataFrame:
    """Newest load per endpoint, its age in whole minutes at ``as_of`` and whether it exceeds ``max_age``."""
    newest = raw.groupBy("source_endpoint").agg(F.max("ingestion_timestamp").alias("last_loaded_at"))
    age = calendar.whole_minutes_between(F.col("last_loaded_at"), F.lit(as_of))
    return newest.select("source_endpoint", "last_loaded_at", age.alias("age_minutes"),
                         (age > F.lit(int(max_age.total_seconds() // 60))).alias("is_stale"))


def staging_null_profile(stg: DataFrame) -> DataFrame:
    """Null count of every staged column other than lineage, from one aggregate pass."""
    columns = [c for c in staging.STG_FLIGHT_COLUMNS if c not in staging.LINEAGE]
    counts = stg.agg(F.count(F.lit(1)).alias("total_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot(["total_rows"], columns, "column_name", "null_rows").select(
        "column_name", "null_rows", "total_rows")
