"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter

import duckdb

TABLES = ["raw_flights", "api_pages", "extraction_runs", "quota_watermarks", "source_schedules", "tracked_flights"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def canon(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, places)
    if isinstance(v, (list, tuple)):
        return tuple(canon(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x, places)) for k, x in v.items()))
    return v


def json_canon(v):
    return None if v is None else json.dumps(json.loads(v), sort_keys=True)


def spark_rows(df, columns):
    return [tuple(canon(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    cols = rel.columns
    idx = [cols.index(c) for c in columns]
    return [tuple(canon(row[i]) for i in idx) for row in rel.fetchall()]


def assert_same(spark_df, con, sql, skip=("updated_at",), json_cols=()):
    rel = con.sql(sql)
    assert list(spark_df.columns) == list(rel.columns), (spark_df.columns, rel.columns)
    columns = [c for c in spark_df.columns if c not in skip]
    left = spark_rows(spark_df, columns)
    right = duck_rows(con, sql, columns)
    if json_cols:
        pos = [columns.index(c) for c in json_cols]
        left = [tuple(json_canon(x) if i in pos else x for i, x in enumerate(r)) for r in left]
        right = [tuple(json_canon(x) if i in pos else x for i, x in enumerate(r)) for r in right]
    lc, rc = Counter(left), Counter(right)
    only_spark = list((lc - rc).elements())[:5]
    only_duck = list((rc - lc).elements())[:5]
    assert len(left) == len(right) and not only_spark and not only_duck, (
        f"rows spark={len(left)} duck={len(right)}\nonly in spark: {only_spark}\nonly in duckdb: {only_duck}")
