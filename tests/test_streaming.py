"""Streams give the batch answer whatever the file order and micro-batch split, also across a restart."""

import random
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from skymart import jobs, oracles
from skymart.sources import tables
from skymart.streaming import ingest, live
from skymart.streaming.keyed import KeyedTable
from skymart.streaming.sources import table_pattern
from tests.compare import assert_same, duck


def split_files(src: str, out_dir: str, parts: int, seed: int) -> list[str]:
    """Write the table at ``src`` as ``parts`` files whose names sort in a shuffled row order."""
    table = pq.read_table(src)
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    table = table.take(order)
    size = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"{out_dir}/part_{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), name)
        names.append(name)
    return names


def test_stream_ingest_matches_batch_with_restart(spark, odd_dir):
    landing_dir = tempfile.mkdtemp(prefix="pages-")
    stash = tempfile.mkdtemp(prefix="pages-later-")
    files = split_files(tables.table_path(odd_dir, "api_pages"), stash, 4, seed=7)
    root = tempfile.mkdtemp(prefix="stream-ingest-")
    runs = tables.extraction_runs(spark, odd_dir)
    watermarks = tables.quota_watermarks(spark, odd_dir)
    job = ingest.StreamingIngestion(spark, root, runs, watermarks)
    job.start_from(tables.raw_flights(spark, odd_dir))
    for f in files[:2]:
        shutil.copy(f, landing_dir)
    job.run(ingest.page_stream(spark, landing_dir, "part_*.parquet", max_files_per_trigger=1))
    for f in files[2:]:
        shutil.copy(f, landing_dir)
    restarted = ingest.StreamingIngestion(spark, root, runs, watermarks)
    result = restarted.run(ingest.page_stream(spark, landing_dir, "part_*.parquet", max_files_per_trigger=1))
    assert_same(result, duck(odd_dir), oracles.sql("extraction_run"), skip=("raw_id", "ingestion_timestamp"),
                json_cols=("raw_payload",))


def test_live_tables_match_batch_in_any_order(spark, odd_dir):
    landing_dir = tempfile.mkdtemp(prefix="records-")
    split_files(tables.table_path(odd_dir, "raw_flights"), landing_dir, 5, seed=3)
    con = duck(odd_dir)
    for name, build in (("status_board_upsert", live.status_board_upsert),
                        ("stream_airport_movements", live.stream_airport_movements),
                        ("stream_delay_alerts", live.stream_delay_alerts)):
        root = tempfile.mkdtemp(prefix=f"{name}-")
        records = live.raw_record_stream(spark, landing_dir, "part_*.parquet", max_files_per_trigger=2)
        assert_same(build(records, root), con, oracles.sql(name))


def test_status_board_resumes_after_restart(spark, odd_dir):
    stash = tempfile.mkdtemp(prefix="records-later-")
    landing_dir = tempfile.mkdtemp(prefix="records-")
    files = split_files(tables.table_path(odd_dir, "raw_flights"), stash, 4, seed=11)
    root = tempfile.mkdtemp(prefix="board-")
    for f in files[:2]:
        shutil.copy(f, landing_dir)
    live.status_board_upsert(live.raw_record_stream(spark, landing_dir, "part_*.parquet", 1), root)
    for f in files[2:]:
        shutil.copy(f, landing_dir)
    board = live.status_board_upsert(live.raw_record_stream(spark, landing_dir, "part_*.parquet", 1), root)
    assert_same(board, duck(odd_dir), oracles.sql("status_board_upsert"))


def test_streams_read_tables_of_many_files(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="many-files-")
    for name in ("raw_flights", "api_pages", "extraction_runs", "quota_watermarks"):
        spark.read.parquet(tables.table_path(odd_dir, name)).repartition(5).write.parquet(tables.table_path(folder, name))
    con = duck(odd_dir)
    for name in ("status_board_upsert", "stream_airport_movements", "stream_delay_alerts"):
        assert_same(getattr(jobs, name)(spark, folder), con, oracles.sql(name))
    assert_same(jobs.stream_ingest(spark, folder), con, oracles.sql("stream_ingest"), skip=("raw_id", "ingestion_timestamp"),
                json_cols=("raw_payload",))


def test_stream_audits_every_run(spark, odd_dir):
    job = ingest.StreamingIngestion(spark, tempfile.mkdtemp(prefix="stream-audit-"), tables.extraction_runs(spark, odd_dir),
                                    tables.quota_watermarks(spark, odd_dir))
    job.start_from(tables.raw_flights(spark, odd_dir))
    pages = tables.api_pages(spark, odd_dir)
    job.run(ingest.page_stream(spark, table_pattern(tables.table_path(odd_dir, "api_pages")), "*.parquet"), pages)
    assert_same(spark.read.parquet(job.audit_path), duck(odd_dir), oracles.sql("run_audit"))


def test_live_table_opens_only_the_days_of_a_micro_batch(spark, tmp_path):
    """What is stored for another day is overwritten with made-up text, which no reader would survive."""
    table = KeyedTable(spark, str(tmp_path), ["k"], "day", lambda rows: rows.groupBy("k", "day").agg(F.sum("n").alias("n")))
    schema = "k string, day string, n long"
    table.merge(spark.createDataFrame([("a", "1", 1), ("b", "2", 1)], schema), 0)
    stored = {file: file.read_bytes() for file in tmp_path.rglob("*.parquet") if file.parent.name == "__part=p1"}
    assert len(stored) == 2
    for file in stored:
        file.write_text("not a table")
    table.merge(spark.createDataFrame([("b", "2", 5), ("c", "2", 1)], schema), 1)
    for file, content in stored.items():
        file.write_bytes(content)
    assert {tuple(row) for row in table.read().select("k", "n").collect()} == {("a", 1), ("b", 6), ("c", 1)}
