"""Closed flight dates keep their figures, whatever arrives later."""

from pyspark.sql import functions as F

from skymart.plans import closing, staging
from skymart.sources import tables


def test_later_closings_leave_closed_dates_alone(spark, sf_small, tmp_path):
    flat = staging.flatten(tables.raw_flights(spark, sf_small), keep_extras=True).persist()
    middle = flat.agg(F.percentile_approx("ingestion_timestamp", 0.5)).first()[0]
    days = closing.ClosedDays.create(spark, str(tmp_path / "closing"))
    assert days.until() is None and days.restatements(flat).isEmpty()
    first = days.close(flat.filter(F.col("ingestion_timestamp") <= F.lit(middle)))
    frozen = sorted(map(str, days.flights().collect()))
    assert frozen

    # Made up for the test: the feed now says that every flight was cancelled.
    changed = flat.withColumn("flight_status", F.lit("cancelled"))
    last = closing.ClosedDays(spark, days.flights_path.removesuffix("/flights")).close(changed)
    assert last > first and days.close(changed) == last
    assert sorted(map(str, days.flights().filter(F.col("flight_date") <= F.lit(first)).collect())) == frozen
    rows = days.restatements(changed).collect()
    assert all(r.restated_flights <= r.closed_flights <= r.final_flights == r.final_cancelled for r in rows)
    assert any(r.restated_flights for r in rows if r.flight_date <= first) and not any(r.restated_flights for r in rows if r.flight_date > first)
    flat.unpersist()


def test_a_stopped_closing_counts_for_nothing(spark, sf_small, tmp_path):
    flat = staging.flatten(tables.raw_flights(spark, sf_small), keep_extras=True)
    days = closing.ClosedDays.create(spark, str(tmp_path / "closing"))
    stray = flat.select(*closing.physical.GRAIN[:3], F.lit("x").alias("operating_id"), *closing.FIGURES)
    stray.write.parquet(f"{days.flights_path}/until=2020-01-01")
    assert days.until() is None and days.flights().isEmpty()
