"""The report tables written from one staging table are those that the reports give on their own."""

import pytest

from skymart import jobs, oracles
from skymart.plans import dashboard
from tests.compare import assert_same, duck

REPORTS = ["delay_by_route", "delay_by_calendar", "delay_by_hour", "airline_reliability", "airport_traffic_daily"]


@pytest.fixture(scope="module")
def staging_table(spark, odd_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("staging") / "stg_flights")
    jobs.Feed(spark, odd_dir).flat.write.parquet(path)
    return path


def test_each_written_report(spark, odd_dir, staging_table, tmp_path):
    """Medians and means come from counts here, and from single flights in SQL. A second refresh gives the same tables."""
    flat = spark.read.parquet(staging_table)
    for _ in range(2):
        dashboard.refresh(flat, str(tmp_path))
        for name in REPORTS:
            assert_same(spark.read.parquet(str(tmp_path / name)), duck(odd_dir), oracles.sql(name))


def test_existing_staging_table_stands_in_for_the_feed(spark, odd_dir, staging_table):
    found = {r.report_name: tuple(r) for r in jobs.dashboard_refresh(spark, "/no/such/folder", staging_table).collect()}
    assert found == {r.report_name: tuple(r) for r in jobs.dashboard_refresh(spark, odd_dir).collect()}
    assert found["airport_traffic_daily"][2] == 2 * found["delay_by_route"][2] > 0


def test_empty_staging_table(spark, staging_table, tmp_path):
    rows = dashboard.refresh(spark.read.parquet(staging_table).limit(0), str(tmp_path)).collect()
    assert sorted(tuple(r) for r in rows) == [(name, 0, 0) for name in sorted(REPORTS)]
