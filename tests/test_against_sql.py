"""Every job that has checking SQL returns the same rows as that SQL, on the clean and the odd tables."""

import pytest

from skymart import jobs, oracles
from tests.compare import assert_same, duck

NAMES = oracles.names()
# Columns that are fresh on every run (new row ids, load and build times) and so are not compared.
FRESH = {
    "raw_land": ("raw_id", "ingestion_timestamp"),
    "extraction_run": ("raw_id", "ingestion_timestamp"),
    "stream_ingest": ("raw_id", "ingestion_timestamp"),
}
# Columns holding JSON text, compared as JSON values.
JSON_COLUMNS = {"page_unnest": ("record",), "raw_land": ("raw_payload",), "extraction_run": ("raw_payload",),
                "stream_ingest": ("raw_payload",)}


def check(spark, data_dir, name):
    skip = ("updated_at",) + FRESH.get(name, ())
    assert_same(getattr(jobs, name)(spark, data_dir), duck(data_dir), oracles.sql(name), skip=skip,
                json_cols=JSON_COLUMNS.get(name, ()))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_small(spark, sf_small, name):
    check(spark, sf_small, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_odd(spark, odd_dir, name):
    check(spark, odd_dir, name)
