"""The scheduled refresh: what each run's records became, and which marts readers see."""

import datetime as dt
import json
from collections import Counter

import pytest

from skymart import jobs, oracles
from skymart.plans import quality, refresh
from skymart.sources import landing
from tests.compare import duck


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_every_record_is_accounted_for(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = {r.pipeline_run_id: r for r in jobs.validated_refresh(spark, data_dir).collect()}
    con = duck(data_dir)
    con.execute(f"CREATE TABLE landed AS SELECT * REPLACE (coalesce(raw_id, 'new ' || row_number() OVER ()) AS raw_id) FROM ({oracles.sql('extraction_run')})")
    con.execute("CREATE OR REPLACE VIEW raw_flights AS SELECT * FROM landed")
    loaded = dict(con.sql("SELECT pipeline_run_id, count(*) FROM landed GROUP BY ALL").fetchall())
    con.execute(f"CREATE TABLE rejected AS {oracles.sql('quarantine_split')}")
    rejected = dict(con.sql("SELECT pipeline_run_id, count(*) FROM landed WHERE raw_id IN (SELECT raw_id FROM rejected) GROUP BY ALL").fetchall())
    runs = {run for run, in con.sql("SELECT pipeline_run_id FROM extraction_runs").fetchall()}
    assert sum(rejected.values()) > 0
    assert set(found) == runs | set(loaded)
    assert {run: (r.rows_loaded, r.rows_rejected, r.rows_staged) for run, r in found.items()} == {
        run: (loaded.get(run, 0), rejected.get(run, 0), loaded.get(run, 0) - rejected.get(run, 0)) for run in found}
    assert all(0 <= r.fact_rows <= r.rows_staged for r in found.values())
    con.execute("CREATE OR REPLACE VIEW raw_flights AS SELECT * FROM landed WHERE raw_id NOT IN (SELECT raw_id FROM rejected)")
    assert sum(r.fact_rows for r in found.values()) == con.sql(f"SELECT count(*) FROM ({oracles.sql('fact_grain')})").fetchall()[0][0]


def record(number, status="landed", **changes):
    """A made-up flight record."""
    side = {"iata": "AAA", "icao": "AAAA", "airport": "A", "timezone": "UTC", "delay": None, "scheduled": "2026-01-05T10:00:00+00:00"}
    return {"flight_date": "2026-01-05", "flight_status": status, "departure": side, "arrival": side | {"iata": "BBB"},
            "airline": {"name": "X", "iata": "XX", "icao": "XXX"}, "flight": {"number": str(number), "iata": f"XX{number}", "icao": f"XXX{number}"}} | changes


def raw_of(spark, records):
    stamp = dt.datetime(2026, 1, 5, 12, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(f"id{i}", "/e", "batch_20260105_12", f"run{i % 2}", stamp, json.dumps(r)) for i, r in enumerate(records)],
                                 landing.RAW_SCHEMA)


def test_readers_keep_the_former_marts_when_an_assertion_fails(spark, tmp_path):
    """The second refresh holds a status that nobody accepts, and is told to mind it."""
    runs = spark.createDataFrame([("run0",), ("idle",)], "pipeline_run_id string")
    releases = refresh.Releases.create(spark, str(tmp_path / "marts"))
    assert releases.current() is None
    audit = releases.refresh(raw_of(spark, [record(1), record(2), record(3, flight_date=None)]), runs, 1)
    assert {tuple(r) for r in audit.collect()} == {("run0", 2, 1, 1, 1), ("run1", 1, 0, 1, 1), ("idle", 0, 0, 0, 0)}
    assert releases.current().table("fact_flight").count() == spark.table("fact_flight").count() == 2

    broken = raw_of(spark, [record(n, status="lost") for n in range(5)])
    releases.refresh(broken, runs, 2, reported_only=())
    assert refresh.Releases(spark, releases.root).current().table("fact_flight").count() == spark.table("fact_flight").count() == 2
    releases.refresh(broken, runs, 3)
    assert releases.current().table("fact_flight").count() == spark.table("fact_flight").count() == 5


def test_rejected_records_keep_their_payload_and_reach_no_staging(spark, tmp_path):
    """Delays may be any number or numeric text; other texts, times without offset and impossible dates are rejected."""
    def delayed(delay):
        return record(1, departure=record(1)["departure"] | {"delay": delay})

    fine = [delayed(d) for d in (5, -3.5, "15", " 7 ", 99999999999999999999, 1e30, None)]
    wrong = [delayed("soon"), delayed(True), delayed({"minutes": 5}), delayed(""), record(1, flight_date="2026-02-30", arrival=None),
             record(1, departure=record(1)["departure"] | {"actual": "2026-01-05T10:00:00"})]
    valid, rejected = quality.quarantine_split(raw_of(spark, fine + wrong), str(tmp_path / "checked"))
    assert sorted(r.raw_id for r in valid.collect()) == [f"id{i}" for i in range(len(fine))]
    reasons = Counter(tuple(r.reasons) for r in rejected.collect())
    assert reasons == {("bad_delay",): 4, ("bad_flight_date", "missing_arrival_airport"): 1, ("bad_timestamp",): 1}
    assert sorted(r.raw_payload for r in rejected.collect()) == sorted(map(json.dumps, wrong))
