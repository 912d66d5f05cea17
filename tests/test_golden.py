"""Twelve hand-built records covering the feed's known defects, checked against hand-derived results.

All records are made up for the test: invented airports, airlines and flight numbers.
"""

import copy
import datetime as dt
import json

import pytest

from skymart.plans import checks, marts, physical, staging

TEMPLATE = {
    "flight_date": "2026-06-24",
    "flight_status": "scheduled",
    "departure": {"airport": "Alpha", "iata": "AAA", "icao": "XAAA", "timezone": "Asia/Shanghai",
                  "terminal": "1", "gate": "A1", "delay": 12,
                  "scheduled": "2026-06-24T10:00:00+08:00", "estimated": None, "actual": None},
    "arrival": {"airport": "Bravo", "iata": "BBB", "icao": "XBBB", "timezone": "Europe/Paris",
                "terminal": None, "gate": None, "delay": None,
                "scheduled": "2026-06-24T16:00:00+02:00", "estimated": None, "actual": None},
    "airline": {"name": "One Air", "iata": "O1", "icao": "ONE"},
    "flight": {"number": "100", "iata": "O1100", "icao": "ONE100"},
    "aircraft": None,
}
OVERRIDES = {
    "r01": {},
    "r02": {"flight_status": "landed"},
    "r03": {"airline": {"name": "Two Air", "iata": "T2", "icao": "TWO"},
            "flight": {"number": "900", "iata": "T2900", "icao": "TWO900",
                       "codeshared": {"airline_name": "one air", "airline_iata": "o1", "airline_icao": "one",
                                      "flight_number": "100"}}},
    "r04": {"flight": {"number": "101", "iata": "O1101", "icao": "ONE101", "codeshared": None},
            "flight_status": None},
    "r05": {"airline": {"name": "empty", "iata": "E3", "icao": "EMP"},
            "flight": {"number": "300", "iata": "E3300", "icao": "EMP300"}, "departure.iata": "CCC",
            "departure.icao": "XCCC", "departure.airport": "Charlie", "departure.timezone": "+8"},
    "r06": {"arrival.iata": None},
    "r07": {"flight_date": None},
    "r08": {"flight_date": "2027-01-01", "flight_status": "unknown"},
    "r09": {"airline.iata": None, "flight": {"number": "105", "icao": "ONE105"}, "aircraft": {"icao24": "ABC123"}},
    "r10": {"flight": {"number": "106", "iata": "O1106"}, "aircraft": {"icao24": "ABC123", "registration": "N1"},
            "departure.delay": 12.5, "arrival.scheduled": "2026-06-23T16:00:00+02:00"},
    "r11": {"flight": None, "airline": None},
    "r12": {"flight": None, "airline": None, "departure.gate": "B2"},
}


def record(overrides):
    rec = copy.deepcopy(TEMPLATE)
    for key, value in overrides.items():
        parts = key.split(".")
        target = rec
        for p in parts[:-1]:
            target = target[p]
        target[parts[-1]] = value
    return json.dumps(rec)


@pytest.fixture(scope="module")
def golden(spark):
    rows = []
    for raw_id, overrides in OVERRIDES.items():
        loaded = dt.datetime(2026, 6, 24, 19 if raw_id == "r02" else 12, tzinfo=dt.timezone.utc)
        rows.append((raw_id, "/v1/flights", loaded.strftime("batch_%Y%m%d_%H"), "run-1", loaded, record(overrides)))
    raw = spark.createDataFrame(rows, "raw_id string, source_endpoint string, batch_id string, "
                                      "pipeline_run_id string, ingestion_timestamp timestamp, raw_payload string")
    flat = staging.flatten(raw, keep_extras=True).cache()
    stg = flat.select(*staging.STG_FLIGHT_COLUMNS)
    dims = {"dim_airport": marts.dim_airport(staging.stg_airports(stg)),
            "dim_airline": marts.dim_airline(staging.stg_airlines(stg)),
            "dim_aircraft": marts.dim_aircraft(staging.stg_aircraft(stg)),
            "dim_date": marts.dim_date(spark)}
    fact = marts.fact_flight(stg, dims["dim_airport"], dims["dim_airline"], dims["dim_aircraft"])
    return {"flat": flat, "stg": stg, "fact_flight": fact, **dims}


def test_staging(golden):
    rows = {r.raw_id: r for r in golden["stg"].collect()}
    assert len(rows) == 12
    assert {k for k, r in rows.items() if r.is_codeshare} == {"r03", "r04"}
    objects = {r.raw_id for r in golden["flat"].filter("codeshare_is_object").collect()}
    assert objects == {"r03"}
    assert rows["r10"].departure_delay_minutes == 13
    assert rows["r01"].departure_scheduled == dt.datetime(2026, 6, 24, 2, 0)
    assert rows["r05"].airline_name is None and rows["r05"].departure_timezone == "+8"


def test_dimensions(golden):
    airports = {r.airport_iata: r for r in golden["dim_airport"].collect()}
    assert set(airports) == {"AAA", "BBB", "CCC"} and airports["CCC"].timezone is None
    airlines = {r.airline_iata or r.airline_icao: r for r in golden["dim_airline"].collect()}
    assert set(airlines) == {"E3", "O1", "ONE", "T2", "o1"} and airlines["E3"].airline_name is None
    aircraft = golden["dim_aircraft"].collect()
    assert [(a.aircraft_icao24, a.aircraft_registration) for a in aircraft] == [("ABC123", "N1")]
    assert golden["dim_date"].count() == 1096


def test_fact(golden):
    fact = {r.raw_id: r for r in golden["fact_flight"].collect()}
    assert set(fact) == {"r02", "r03", "r04", "r05", "r08", "r09", "r10", "r11"}
    assert fact["r02"].flight_key == "982b38a1bd730aababc80526fb84d6ab"
    assert fact["r09"].aircraft_key is not None and fact["r02"].aircraft_key is None


def test_physical_flights(golden):
    rows = physical.physical_flights(golden["flat"]).collect()
    assert len(rows) == 7
    merged = next(r for r in rows if r.operating_id == "O1 100" and r.flight_date == dt.date(2026, 6, 24))
    assert merged.raw_id == "r02" and merged.codeshare_count == 1 and not merged.has_codeshare


def test_check_suite(golden):
    marts_ = {name: golden[name] for name in marts.MARTS}
    suite = {r.test_name: r for r in checks.check_suite(marts_).collect()}
    assert len(suite) == 17
    failed = {k: r.failures for k, r in suite.items() if not r.passed}
    assert failed == {"relationships_fact_flight_date_key": 1, "accepted_values_fact_flight_flight_status": 1}


def test_unreadable_delays_and_times_are_null(spark):
    from pyspark.sql import functions as F

    from skymart.functions import payload

    # Made up for the test: values that the feed never promises.
    delays = {"15": 15, '"15"': 15, "7.5": 8, "true": None, "99999999999999999999": None, "1e50": None, '"x"': None, "null": None}
    times = {'"2026-06-24T10:00:00+02:00"': "2026-06-24 08:00:00", '"2026-06-24T10:00:00"': None, '"2026-06-24"': None, "1750000000": None}
    for values, read, as_text in ((delays, payload.minutes_at, False), (times, payload.instant_at, True)):
        rows = spark.createDataFrame([(k, f'{{"v": {k}}}') for k in values], "k string, j string")
        value = read(payload.parse(F.col("j")), "$.v")
        found = dict(map(tuple, rows.select("k", value.cast("string") if as_text else value).collect()))
        assert found == values


def test_delays_follow_aircraft_within_their_counts(spark, sf_mid):
    from skymart import jobs

    rows = jobs.route_delay_propagation(spark, sf_mid).collect()
    assert rows and sum(r.late_departures for r in rows) > 0
    for r in rows:
        assert r.late_departures <= r.reported_departures <= r.late_arrivals <= r.rotations
        assert r.propagation_rate == (r.late_departures / r.reported_departures if r.reported_departures else None)
