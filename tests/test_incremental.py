"""The incrementally refreshed fact equals a full rebuild on the raw table after landing."""

import tempfile

from skymart import jobs, oracles
from skymart.plans import incremental, staging
from tests.compare import TABLES, assert_same, duck

FIXED = ["flight_key", "date_key", "departure_airport_key", "arrival_airport_key", "airline_key", "aircraft_key",
         "flight_status", "departure_delay_minutes", "arrival_delay_minutes", "raw_id", "batch_id"]


def test_refresh_equals_rebuild(spark, odd_dir):
    refresh = jobs.IncrementalRefresh(jobs.Feed(spark, odd_dir))
    result = refresh.run()
    after = tempfile.mkdtemp(prefix="raw-after-")
    refresh.raw_after().write.parquet(f"{after}/landed")
    con = duck(odd_dir)
    for t in TABLES:
        if t != "raw_flights":
            con.execute(f"COPY (SELECT * FROM {t}) TO '{after}/{t}.parquet' (FORMAT parquet)")
    con.execute(f"COPY (SELECT * FROM read_parquet('{after}/landed/*.parquet')) TO '{after}/raw_flights.parquet' "
                "(FORMAT parquet)")
    sql = f"SELECT {', '.join(FIXED)} FROM ({oracles.sql('fact_flight')})"
    assert_same(result.select(*FIXED), duck(after), sql, skip=())


def test_unaffected_dates_keep_their_rows(spark, odd_dir):
    refresh = jobs.IncrementalRefresh(jobs.Feed(spark, odd_dir))
    result = refresh.run()
    stamps = result.groupBy("date_key").agg({"updated_at": "min"}).withColumnRenamed("min(updated_at)", "t")
    assert stamps.select("t").distinct().count() == 2


def test_staging_after_refresh_is_the_flattened_raw_table(spark, odd_dir):
    refresh = jobs.IncrementalRefresh(jobs.Feed(spark, odd_dir))
    refresh.run()
    found = incremental.read_staging(spark, refresh.staging_path).drop("date_key")
    expected = staging.flatten(refresh.raw_after(), keep_extras=True).select(found.columns)
    assert found.filter("flight_date is null").count() > 0
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_refresh_reads_only_touched_partitions(spark, odd_dir, capsys):
    refresh = jobs.IncrementalRefresh(jobs.Feed(spark, odd_dir))
    refresh.run()
    stg = incremental.read_staging(spark, refresh.staging_path)
    one_day = stg.filter("date_key is not null").select("date_key").limit(1)
    stg.filter(incremental.on_dates(one_day)).explain("formatted")
    pruned = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PartitionFilters")]
    assert len(pruned) == 1 and "date_key" in pruned[0]
