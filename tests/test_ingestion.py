"""The ingestion job over several loads: state is carried, repeated and stopped loads do no harm.

All rows are made up for the test.
"""

import datetime as dt
from pathlib import Path

import pytest

from skymart import jobs
from skymart.plans import control
from skymart.plans.ingestion import Ingestion
from skymart.sources import landing
from skymart.streaming.ingest import StreamingIngestion
from tests.test_scenarios import PAGE_SCHEMA, RUN_SCHEMA, UTC, WM_SCHEMA, page, run, wm


@pytest.fixture
def start(spark, tmp_path):
    """Ingestion tables with an empty raw table and a source that has used 98 of its 100 requests."""
    def create():
        return Ingestion.create(spark, str(tmp_path / "state"), spark.createDataFrame([], landing.RAW_SCHEMA),
                                spark.createDataFrame([wm(98, "2026-01")], WM_SCHEMA))
    return create


def load(spark, state, pages, runs):
    return state.load(spark.createDataFrame(pages, PAGE_SCHEMA), spark.createDataFrame(runs, RUN_SCHEMA))


def everything(state):
    """All that the tables hold, row ids and load times of the raw table included."""
    tables = (state.raw(), state.log(), state.ledger(), state.watermarks())
    return [sorted(map(str, table.collect())) for table in tables]


def test_quota_and_log_carry_over(spark, start):
    state = start()
    load(spark, state, [page(1, "r1", 3)], [run("r1", 1)])
    again = Ingestion(spark, state.root)
    load(spark, again, [page(2, "r2", 2), page(3, "r3", 1)], [run("r2", 2), run("r3", 3)])
    log = {r.pipeline_run_id: (r.load, r.execution_status, r.rows_loaded) for r in again.log().collect()}
    assert log == {"r1": (1, "SUCCESS", 3), "r2": (2, "SUCCESS", 2), "r3": (2, "SKIPPED", 0)}
    assert [(r.requests_used_this_month, r.last_batch_id) for r in again.watermarks().collect()] == [(100, "batch_20260101_02")]
    assert sorted(r.pipeline_run_id for r in again.ledger().collect()) == ["r1", "r2"]


def test_repeated_load_changes_nothing(spark, start):
    state, pages, runs = start(), [page(1, "r1", 3), page(2, "r2", 2)], [run("r1", 1), run("r2", 2)]
    assert load(spark, state, pages, runs) == 1
    before = everything(state)
    assert load(spark, state, pages, runs) == 1
    assert everything(state) == before


@pytest.mark.parametrize("broken", ["charged_runs", "quota_watermark_upsert", "run_audit"])
def test_stopped_load_is_started_again(spark, start, monkeypatch, broken):
    """A failure at any of the later steps charges no run twice and logs none that is not done."""
    state, pages, runs = start(), [page(1, "r1", 3)], [run("r1", 1)]

    def fail(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(control, broken, fail)
        with pytest.raises(RuntimeError):
            load(spark, state, pages, runs)
    assert state.last_load() == 0 and state.log().isEmpty() and state.ledger().isEmpty()
    assert state.watermarks().first().requests_used_this_month == 98
    load(spark, state, pages, runs)
    assert state.raw().count() == 3 and state.log().count() == 1 and state.ledger().count() == 1
    assert state.watermarks().first().requests_used_this_month == 99


def test_landing_one_batch_leaves_other_files_alone(spark, tmp_path):
    """Forty sources have a batch in the same hour; replacing one reads and rewrites the files of its source bucket only.

    The files of all other buckets are overwritten with made-up text, which no reader would survive.
    """
    path = str(tmp_path / "raw")
    stamp = dt.datetime(2026, 1, 1, tzinfo=UTC)
    rows = [(f"id{i}", f"/e/{i}", "batch_20260101_10", f"old{i}", stamp, "{}") for i in range(40)]
    landing.write_raw_table(spark.createDataFrame(rows, landing.RAW_SCHEMA), path)
    before = {file: file.read_bytes() for file in Path(path).rglob("*.parquet")}
    own = {row[0] for row in spark.createDataFrame([("/e/7",)], "source_endpoint string").select(landing.source_bucket()).collect()}
    for file in before:
        if file.parent.name != f"source_bucket={min(own)}":
            file.write_text("not a table")
    runs = spark.createDataFrame([run("new", 10, endpoint="/e/7")], RUN_SCHEMA)
    pages = spark.createDataFrame([page(1, "new", 2, "/e/7")], PAGE_SCHEMA)
    winners = landing.batch_winners(pages, runs)
    landing.replace_batches(spark, path, landing.winning_rows(landing.raw_land(pages, runs), winners), winners)
    after = set(Path(path).rglob("*.parquet"))
    assert len({file.parent for file in before.keys() ^ after}) == 1 < len({file.parent for file in before})
    for file in before.keys() & after:
        file.write_bytes(before[file])
    counts = {r.source_endpoint: r["count"] for r in landing.read_raw_table(spark, path).groupBy("source_endpoint").count().collect()}
    assert counts == {f"/e/{i}": 2 if i == 7 else 1 for i in range(40)}


def test_raw_table_opens_few_partitions_a_day(spark, tmp_path):
    """Twenty sources with a batch in every hour of a day fill the partitions of that day, not some for every hour."""
    path = str(tmp_path / "raw")
    stamp = dt.datetime(2026, 1, 1, tzinfo=UTC)
    rows = [(f"id{i}-{h}", f"/e/{i}", f"batch_20260101_{h:02d}", f"old{i}", stamp, "{}") for i in range(20) for h in range(24)]
    landing.write_raw_table(spark.createDataFrame(rows, landing.RAW_SCHEMA), path)
    assert len({file.parent for file in Path(path).rglob("*.parquet")}) <= landing.SOURCE_BUCKETS
    runs = spark.createDataFrame([run("new", 10, endpoint="/e/7")], RUN_SCHEMA)
    pages = spark.createDataFrame([page(1, "new", 2, "/e/7")], PAGE_SCHEMA)
    winners = landing.batch_winners(pages, runs)
    replaced = winners.first().batch_id
    landing.replace_batches(spark, path, landing.winning_rows(landing.raw_land(pages, runs), winners), winners)
    kept = {(r.raw_id, r.batch_id) for r in landing.read_raw_table(spark, path).filter("pipeline_run_id != 'new'").collect()}
    assert kept == {(r[0], r[2]) for r in rows if (r[1], r[2]) != ("/e/7", replaced)}
    assert {(r.source_endpoint, r.batch_id) for r in landing.read_raw_table(spark, path, winners).collect()} == {(f"/e/{i}", replaced) for i in range(20)}


def test_stream_stores_landings_by_day(spark, tmp_path):
    """A micro-batch with pages of every hour of a day writes one partition of owners and one of records."""
    runs = spark.createDataFrame([run(f"r{h}", h) for h in range(24)], RUN_SCHEMA)
    pages = spark.createDataFrame([page(h, f"r{h}", 2) for h in range(24)], PAGE_SCHEMA)
    job = StreamingIngestion(spark, str(tmp_path), runs, spark.createDataFrame([wm(0, "2026-01")], WM_SCHEMA))
    job.start_from(spark.createDataFrame([], landing.RAW_SCHEMA))
    job.process(pages, 0)
    for path in (job.owners_path, job.records_path):
        assert len({file.parent for file in Path(path).rglob("*.parquet")}) == 1
    counts = landing.read_raw_table(spark, job.raw_path).groupBy("batch_id").count().collect()
    assert len(counts) == 24 and {r["count"] for r in counts} == {2}


def test_drops_end_in_the_same_raw_table_as_one_run(spark, sf_small, monkeypatch):
    states = []
    create = Ingestion.create.__func__
    monkeypatch.setattr(Ingestion, "create", classmethod(lambda cls, *args: states.append(create(cls, *args)) or states[-1]))
    jobs.successive_landings(spark, sf_small)
    columns = ["source_endpoint", "batch_id", "pipeline_run_id", "raw_payload"]
    found, expected = (df.select(columns) for df in (states[0].raw(), jobs.extraction_run(spark, sf_small)))
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
