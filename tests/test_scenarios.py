"""State scenarios on small built tables: batch replacement and the monthly quota.

All rows are made up for the test.
"""

import datetime as dt
import json
import tempfile

from skymart.plans import control
from skymart.sources import landing

UTC = dt.timezone.utc
RUN_SCHEMA = ("pipeline_run_id string, source_name string, source_endpoint string, execution_start timestamp, "
              "execution_end timestamp, error_text string")
WM_SCHEMA = ("source_name string, requests_used_this_month long, usage_month string, last_successful_run timestamp, "
             "last_batch_id string, updated_at timestamp")
PAGE_SCHEMA = ("page_id bigint, pipeline_run_id string, source_endpoint string, fetched_at timestamp, "
               "request_offset int, request_limit int, http_status int, body string")


def page(page_id, run, n, endpoint="/e/a"):
    body = json.dumps({"pagination": {"limit": 100, "offset": 0, "count": n, "total": n},
                       "data": [{"flight_date": "2026-01-01", "n": i, "run": run} for i in range(n)]})
    return (page_id, run, endpoint, dt.datetime(2026, 1, 1, 10, 5, tzinfo=UTC), 0, 100, 200, body)


def run(run_id, hour, minute=0, endpoint="/e/a"):
    start = dt.datetime(2026, 1, 1, hour, minute, tzinfo=UTC)
    return (run_id, "feed_a", endpoint, start, start + dt.timedelta(seconds=30), None)


def land(spark, path, pages, runs):
    pages_df = spark.createDataFrame(pages, PAGE_SCHEMA)
    runs_df = spark.createDataFrame(runs, RUN_SCHEMA)
    winners = landing.batch_winners(pages_df, runs_df)
    _, new = landing.replacement(landing.read_raw_table(spark, path), landing.raw_land(pages_df, runs_df), winners)
    landing.replace_batches(spark, path, new, winners)
    return landing.read_raw_table(spark, path)


def counts(df):
    return {(r.source_endpoint, r.batch_id): r["count"] for r in df.groupBy("source_endpoint", "batch_id").count().collect()}


def empty_raw(spark, path):
    landing.write_raw_table(spark.createDataFrame([], landing.RAW_SCHEMA), path)


def test_batch_loaded_twice_keeps_one_copy(spark):
    path = tempfile.mkdtemp(prefix="raw-") + "/t"
    empty_raw(spark, path)
    land(spark, path, [page(1, "a1", 3)], [run("a1", 10)])
    after = land(spark, path, [page(1, "a1", 3)], [run("a1", 10)])
    assert counts(after) == {("/e/a", "batch_20260101_10"): 3}


def test_shrinking_batch_replaces_only_itself(spark):
    path = tempfile.mkdtemp(prefix="raw-") + "/t"
    empty_raw(spark, path)
    land(spark, path, [page(1, "a1", 3), page(2, "b1", 2, "/e/b")], [run("a1", 10), run("b1", 10, 0, "/e/b")])
    after = land(spark, path, [page(3, "a2", 1)], [run("a2", 10, 30)])
    assert counts(after) == {("/e/a", "batch_20260101_10"): 1, ("/e/b", "batch_20260101_10"): 2}
    assert {r.pipeline_run_id for r in after.filter("source_endpoint = '/e/a'").collect()} == {"a2"}


def test_empty_reload_clears_the_batch(spark):
    path = tempfile.mkdtemp(prefix="raw-") + "/t"
    empty_raw(spark, path)
    land(spark, path, [page(1, "a1", 3)], [run("a1", 10)])
    after = land(spark, path, [page(2, "a2", 0)], [run("a2", 10, 30)])
    assert after.count() == 0


def test_latest_run_wins_whatever_the_page_order(spark):
    path = tempfile.mkdtemp(prefix="raw-") + "/t"
    empty_raw(spark, path)
    after = land(spark, path, [page(9, "late", 2), page(1, "early", 5)], [run("early", 10, 1), run("late", 10, 50)])
    assert {r.pipeline_run_id for r in after.collect()} == {"late"} and after.count() == 2


def quota(spark, runs, watermarks):
    decided = control.quota_check(spark.createDataFrame(runs, RUN_SCHEMA), spark.createDataFrame(watermarks, WM_SCHEMA))
    return {r.pipeline_run_id: (r.used_before, r.admitted) for r in decided.collect()}


def wm(used, month, source="feed_a"):
    stamp = dt.datetime(2025, 12, 31, tzinfo=UTC)
    return (source, used, month, stamp, "batch_20251231_00", stamp)


def test_quota_admits_below_limit_then_refuses(spark):
    runs = [run("r1", 1), run("r2", 2), run("r3", 3)]
    assert quota(spark, runs, [wm(98, "2026-01")]) == {"r1": (98, True), "r2": (99, True), "r3": (100, False)}


def test_quota_failed_runs_are_free(spark):
    failed = ("r1", "feed_a", "/e/a", dt.datetime(2026, 1, 1, 1, tzinfo=UTC), None, "load failed")
    runs = [failed, run("r2", 2), run("r3", 3)]
    assert quota(spark, runs, [wm(99, "2026-01")]) == {"r1": (99, True), "r2": (99, True), "r3": (100, False)}


def test_quota_resets_in_a_new_month(spark):
    assert quota(spark, [run("r1", 1)], [wm(100, "2025-12")]) == {"r1": (0, True)}


def test_quota_refuses_unregistered_sources(spark):
    other = ("r1", "feed_x", "/e/x", dt.datetime(2026, 1, 1, 1, tzinfo=UTC), None, None)
    assert quota(spark, [other], [wm(0, "2026-01")]) == {"r1": (0, False)}


def test_quota_counts_charged_runs_around_failed_ones(spark):
    def failed(run_id, hour):
        start = dt.datetime(2026, 1, 1, hour, tzinfo=UTC)
        return (run_id, "feed_a", "/e/a", start, start, "fetch failed")

    runs = [run("r1", 1), failed("r2", 2), run("r3", 3), failed("r4", 4), run("r5", 5), run("r6", 6)]
    assert quota(spark, runs, [wm(97, "2026-01")]) == {
        "r1": (97, True), "r2": (98, True), "r3": (98, True), "r4": (99, True), "r5": (99, True), "r6": (100, False)}
