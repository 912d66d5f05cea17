"""Physical plans: no Python evaluation, no cartesian products, map-side trimming of keep-first dedups."""

import contextlib
import io

import pytest

from skymart import jobs
from skymart.plans import marts, quality, staging

PLAN_CHECKED = ["stg_flights", "stg_airports", "physical_flights", "airport_departure_delay", "delay_by_route",
                "airline_reliability", "airport_traffic_daily", "latest_flight_status", "flight_status_history",
                "gate_conflicts", "connection_opportunities", "codeshare_partners", "source_quality_profile",
                "quota_check", "page_count_check", "delay_by_calendar", "top_delayed_routes"]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLAN_CHECKED)
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, sf_small, name):
    text = plan_text(getattr(jobs, name)(spark, sf_small))
    assert not any(node in text for node in PYTHON_NODES), name
    assert not any(node in text for node in PAIR_NODES), name


def test_keep_first_is_trimmed_before_the_shuffle(spark, sf_small):
    text = plan_text(marts.fact_grain(jobs.Feed(spark, sf_small).stg))
    lines = [line.strip() for line in text.splitlines()]
    limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and line.startswith("+-")]
    exchange = next(i for i, line in enumerate(lines) if "Exchange" in line and line.startswith("+-"))
    assert len(limits) >= 2 and min(limits) < exchange < max(limits)


def test_staged_scan_reads_only_needed_columns(spark, sf_small):
    feed = jobs.Feed(spark, sf_small)
    text = plan_text(feed.stg.groupBy("departure_airport_iata").count())
    schema_line = next(line for line in text.splitlines() if "ReadSchema" in line)
    assert "departure_airport_iata" in schema_line and "raw_id" not in schema_line


def test_each_record_is_searched_once(spark, sf_small):
    """However many of its values are staged or judged, all are read in one pass over the parsed record."""
    raw = jobs.Feed(spark, sf_small).raw
    staged = staging.flatten(raw).select("departure_airport_iata", "arrival_airport_iata", "departure_scheduled", "flight_status")
    judged = quality.with_reasons(raw).select("raw_id", "reasons")
    assert [plan_text(df).count("variant_get(") for df in (staged, judged)] == [1, 1]


def test_fact_takes_only_its_own_columns_from_staging(spark, sf_small):
    """Names and zones belong to the dimensions: the fact's scan does not read them, so its shuffle does not carry them."""
    scans = [line for line in plan_text(jobs.Feed(spark, sf_small).fact).splitlines() if "ReadSchema" in line and "arrival_gate" in line]
    assert scans and not any(name in line for line in scans for name in ("airport_name", "timezone", "aircraft_registration"))
