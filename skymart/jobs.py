"""Runnable jobs: each takes a session and a data folder holding the feed's tables and returns a DataFrame.

A data folder holds ``raw_flights``, ``api_pages``, ``extraction_runs`` and ``quota_watermarks`` as Parquet.
Jobs that must write tables write them under a fresh run folder of the warehouse (``skymart.session``).
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart import session
from skymart.plans import (approximate, batches, checks, closing, control, dashboard, history, incremental, ingestion, learning, marts,
                           network, operations, physical, quality, refresh, reports, staging)
from skymart.sources import landing, pages, tables
from skymart.streaming import ingest as stream_landing
from skymart.streaming import live
from skymart.streaming.sources import table_pattern


class Feed:
    """Lazily built relations of one data folder; nothing runs until a job acts."""

    def __init__(self, spark: SparkSession, data_dir: str, staging_table: str | None = None, records: str = "raw_flights"):
        """``staging_table`` names an already written flattened feed (as ``build_star_schema`` writes it);
        without one, a job flattens the raw table once into its own run folder. ``records`` names the raw table."""
        self.spark = session.prepare(spark)
        self.data_dir = data_dir
        self.staging_table = staging_table
        self.records = records

    @cached_property
    def raw(self) -> DataFrame:
        return tables.raw_flights(self.spark, self.data_dir, self.records)

    @cached_property
    def pages(self) -> DataFrame:
        return tables.api_pages(self.spark, self.data_dir)

    @cached_property
    def runs(self) -> DataFrame:
        return tables.extraction_runs(self.spark, self.data_dir)

    @cached_property
    def watermarks(self) -> DataFrame:
        return tables.quota_watermarks(self.spark, self.data_dir)

    @cached_property
    def flat(self) -> DataFrame:
        """Flattened feed with ``source_endpoint`` and ``codeshare_is_object``, written once as the job's
        staging table so that every later step reads typed columns instead of parsing JSON again."""
        if self.staging_table:
            return self.spark.read.parquet(self.staging_table)
        path = session.new_run_dir(self.spark, "staging") + "/stg_flights"
        return marts.publish_table(staging.flatten(self.raw, keep_extras=True), path)

    @cached_property
    def envelopes(self) -> DataFrame:
        """Pages with their parsed envelope, parsed once for all steps of a job (kept in executor memory
        and disk; lost blocks are recomputed)."""
        return pages.with_envelope(self.pages).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def stg(self) -> DataFrame:
        return self.flat.select(*staging.STG_FLIGHT_COLUMNS)

    @cached_property
    def dim_airport(self) -> DataFrame:
        return marts.dim_airport(staging.stg_airports(self.stg))

    @cached_property
    def dim_airline(self) -> DataFrame:
        return marts.dim_airline(staging.stg_airlines(self.stg))

    @cached_property
    def dim_aircraft(self) -> DataFrame:
        return marts.dim_aircraft(staging.stg_aircraft(self.stg))

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.spark)

    @cached_property
    def fact(self) -> DataFrame:
        return marts.fact_flight(self.stg, self.dim_airport, self.dim_airline, self.dim_aircraft)

    @cached_property
    def physical_wide(self) -> DataFrame:
        return physical.physical_flights_wide(self.flat)

    @cached_property
    def operating_wide(self) -> DataFrame:
        return physical.with_operating_airline(self.physical_wide, self.dim_airline)

    def star_marts(self) -> dict[str, DataFrame]:
        """The five marts as written by a fresh full rebuild."""
        star = self.built_star()
        return {name: star.table(name) for name in marts.MARTS}

    def built_star(self) -> marts.StarSchema:
        """Run the whole transformation job into a fresh run folder and return the written schema."""
        star, _ = marts.build_star_schema(self.raw, session.new_run_dir(self.spark, "star"))
        return star


# --- staging and marts -----------------------------------------------------------------------------------

def stg_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record as one typed row of 41 columns, published as the ``stg_flights`` view."""
    return staging.publish_view(Feed(spark, data_dir).stg, "stg_flights")


def stg_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_airports(Feed(spark, data_dir).stg)


def stg_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_airlines(Feed(spark, data_dir).stg)


def stg_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_aircraft(Feed(spark, data_dir).stg)


def _publish_mart(feed: Feed, name: str, df: DataFrame) -> DataFrame:
    """Write one mart in full into the marts layer of a fresh run folder and return its reader."""
    return marts.publish_table(df, f"{session.new_run_dir(feed.spark, 'marts')}/{name}")


def dim_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport dimension, written in full as a mart table."""
    feed = Feed(spark, data_dir)
    return _publish_mart(feed, "dim_airport", marts.dim_airport(staging.stg_airports(feed.stg)))


def dim_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = Feed(spark, data_dir)
    return _publish_mart(feed, "dim_airline", marts.dim_airline(staging.stg_airlines(feed.stg)))


def dim_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = Feed(spark, data_dir)
    return _publish_mart(feed, "dim_aircraft", marts.dim_aircraft(staging.stg_aircraft(feed.stg)))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feed(spark, data_dir).dim_date


def fact_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feed(spark, data_dir).built_star().table("fact_flight")


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild staging, dimensions and fact; report rows written per mart."""
    feed = Feed(spark, data_dir)
    _, report = marts.build_star_schema(feed.raw, session.new_run_dir(feed.spark, "star"))
    return report


def physical_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feed(spark, data_dir).physical_wide.select(*physical.PHYSICAL_COLUMNS)


def fact_operating_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feed(spark, data_dir).operating_wide.select(*physical.GRAIN, "operating_code", "operating_airline_key")


def airport_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = Feed(spark, data_dir)
    return reports.airport_departure_delay(feed.fact, feed.dim_airport)


# --- data-quality assertions on the marts ---------------------------------------------------------------

def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_unique(Feed(spark, data_dir).star_marts())


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_not_null(Feed(spark, data_dir).star_marts())


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_relationships(Feed(spark, data_dir).star_marts())


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_accepted_values(Feed(spark, data_dir).star_marts())


def check_fact_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_fact_grain(Feed(spark, data_dir).star_marts())


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_suite(Feed(spark, data_dir).star_marts())


def validated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole scheduled cycle: land the landing zone, quarantine bad records, then rebuild, check and publish the marts.

    One row per run: its raw rows, how many were rejected and staged, and how many the fact keeps.
    """
    feed = Feed(spark, data_dir)
    releases = refresh.Releases.create(feed.spark, session.new_run_dir(feed.spark, "releases"))
    return releases.refresh(_ingested(feed).raw(), feed.runs, 1)


# --- raw feed quality ------------------------------------------------------------------------------------

def quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw rows with every failed rule, written to the quarantine layer."""
    feed = Feed(spark, data_dir)
    _, rejected = quality.quarantine_split(feed.raw, session.new_run_dir(feed.spark, "quarantine") + "/flights")
    return rejected.select("raw_id", "batch_id", "reasons")


def raw_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.raw_exact_duplicates(Feed(spark, data_dir).raw)


def payload_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.payload_key_inventory(Feed(spark, data_dir).raw)


def source_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.source_quality_profile(Feed(spark, data_dir).raw)


FRESHNESS_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
FRESHNESS_MAX_AGE = dt.timedelta(hours=24)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.source_freshness(Feed(spark, data_dir).raw, FRESHNESS_AS_OF, FRESHNESS_MAX_AGE)


def staging_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.staging_null_profile(Feed(spark, data_dir).stg)


# --- reports ----------------------------------------------------------------------------------------------

def delay_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_by_route(Feed(spark, data_dir).physical_wide)


def delay_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = Feed(spark, data_dir)
    return reports.delay_by_calendar(feed.physical_wide, feed.dim_date)


def delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_by_hour(Feed(spark, data_dir).physical_wide)


def airline_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.airline_reliability(Feed(spark, data_dir).operating_wide)


def airport_traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = Feed(spark, data_dir)
    return reports.airport_traffic_daily(feed.physical_wide, feed.dim_airport)


def dashboard_refresh(spark: SparkSession, data_dir: str, staging_table: str | None = None) -> DataFrame:
    """Rewrite the five report tables behind the dashboards from one staging table, an existing one if given."""
    feed = Feed(spark, data_dir, staging_table)
    return dashboard.refresh(feed.flat, session.new_run_dir(feed.spark, "dashboard"))


def airport_hourly_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.airport_hourly_peaks(Feed(spark, data_dir).physical_wide)


def route_traffic_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_traffic_monthly(Feed(spark, data_dir).operating_wide)


def codeshare_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.codeshare_partners(Feed(spark, data_dir).flat)


def top_delayed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_delayed_routes(Feed(spark, data_dir).physical_wide)


def on_time_trend_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.on_time_trend_rolling(Feed(spark, data_dir).operating_wide)


def block_time_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.block_time_by_route(Feed(spark, data_dir).physical_wide)


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_histogram(Feed(spark, data_dir).operating_wide)


def new_routes_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.new_routes_monthly(Feed(spark, data_dir).physical_wide)


def aircraft_utilization_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.aircraft_utilization_daily(Feed(spark, data_dir).physical_wide)


def airport_zone_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.airport_zone_variants(Feed(spark, data_dir).stg)


# --- landing zone and ingestion ---------------------------------------------------------------------------

def page_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of every page whose body holds a data array: (page_id, run, position, record)."""
    unnested = pages.page_unnest(Feed(spark, data_dir).pages)
    return unnested.select("page_id", "pipeline_run_id", unnested["position"].cast("int").alias("position"),
                           "record")


def page_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_count_check(Feed(spark, data_dir).pages)


def page_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unloadable pages with their reason, written to the page quarantine."""
    feed = Feed(spark, data_dir)
    path = session.new_run_dir(feed.spark, "quarantine") + "/pages"
    return marts.publish_table(pages.page_validation(feed.pages), path)


def raw_land(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = Feed(spark, data_dir)
    return landing.raw_land(feed.pages, feed.runs)


def _ingested(feed: Feed) -> ingestion.Ingestion:
    """Ingestion tables of a fresh run folder, after landing the whole landing zone."""
    state = ingestion.Ingestion.create(feed.spark, session.new_run_dir(feed.spark, "ingest"), feed.raw, feed.watermarks)
    state.load(feed.pages, feed.runs)
    return state


def extraction_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table after landing every loadable page of the landing zone."""
    return _ingested(Feed(spark, data_dir)).raw()


def batch_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed and inserted per touched batch; the raw table copy is rewritten accordingly."""
    feed = Feed(spark, data_dir)
    report = marts.publish_table(landing.batch_replace_report(feed.raw, feed.envelopes, feed.runs),
                                 session.new_run_dir(feed.spark, "batch_replace") + "/report")
    _ingested(feed)
    return report


#: Where the run log is cut into drops that arrive one after the other.
DROP_CUTS = (dt.datetime(2026, 1, 16, tzinfo=dt.timezone.utc), dt.datetime(2026, 6, 16, tzinfo=dt.timezone.utc))


def successive_landings(spark: SparkSession, data_dir: str, cuts: tuple[dt.datetime, ...] = DROP_CUTS) -> DataFrame:
    """The landing zone in successive drops, cut at run start times, and the last drop once more.

    One row per drop and source: what the audit log and the quota control table hold after it. The repeated drop
    changes nothing, since its runs are logged already.
    """
    feed = Feed(spark, data_dir)
    root = session.new_run_dir(feed.spark, "successive")
    state = ingestion.Ingestion.create(feed.spark, root, feed.raw, feed.watermarks)
    sources = feed.runs.select("source_name").union(feed.watermarks.select("source_name")).distinct()
    start = F.col("execution_start")
    drops = [feed.runs.filter((start >= low if low else F.lit(True)) & (start < high if high else F.lit(True)))
             for low, high in zip((None, *cuts), (*cuts, None), strict=True)]
    for number, runs in enumerate([*drops, drops[-1]], 1):
        state.load(feed.pages.join(runs.select("pipeline_run_id"), "pipeline_run_id", "left_semi"), runs)
        report = ingestion.source_usage(state, sources).select(F.lit(number).alias("drop_no"), "*")
        report.write.mode("append").parquet(f"{root}/report")
    return spark.read.parquet(f"{root}/report")


def quota_check(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = Feed(spark, data_dir)
    return control.quota_check(feed.runs, feed.watermarks)


def quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly usage per source; every charged run is appended to the usage ledger."""
    feed = Feed(spark, data_dir)
    decisions = control.quota_check(feed.runs, feed.watermarks)
    ledger_path = session.new_run_dir(feed.spark, "control") + "/usage_ledger"
    control.charged_runs(feed.runs, decisions).write.mode("append").parquet(ledger_path)
    return control.quota_usage(feed.runs, feed.watermarks, decisions)


def quota_watermark_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = Feed(spark, data_dir)
    path = session.new_run_dir(feed.spark, "control") + "/watermarks"
    return marts.publish_table(control.quota_watermark_upsert(feed.runs, feed.watermarks), path)


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingested(Feed(spark, data_dir)).log().select(*ingestion.AUDIT_COLUMNS)


def run_history_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = Feed(spark, data_dir)
    return control.run_history_daily(run_audit(spark, data_dir), feed.runs)


def quota_refusals_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = Feed(spark, data_dir)
    return control.quota_refusals_monthly(feed.runs, feed.watermarks)


def run_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return control.run_duration_stats(Feed(spark, data_dir).runs)


def source_poll_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return control.source_poll_regularity(Feed(spark, data_dir).runs, tables.read_table(spark, data_dir, "source_schedules"))


def stale_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = Feed(spark, data_dir)
    return control.stale_runs(feed.runs, feed.raw)


def retry_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = Feed(spark, data_dir)
    return control.retry_replacements(feed.runs, feed.watermarks, feed.raw)


# --- landed batches ----------------------------------------------------------------------------------------

def batch_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches.batch_coverage_gaps(Feed(spark, data_dir).raw)


def batch_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches.batch_volume_anomalies(Feed(spark, data_dir).raw)


def late_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches.late_snapshots(Feed(spark, data_dir).flat)


def batch_lineage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = Feed(spark, data_dir)
    return batches.batch_lineage_reconciliation(feed.raw, feed.flat)


# --- listing history -------------------------------------------------------------------------------------

STATUS_AS_OF = dt.datetime(2026, 5, 15, tzinfo=dt.timezone.utc)


def latest_flight_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.latest_flight_status(Feed(spark, data_dir).stg, STATUS_AS_OF)


def flight_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.flight_status_history(Feed(spark, data_dir).stg)


def flight_state_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history table of listing states, written to the warehouse."""
    feed = Feed(spark, data_dir)
    return marts.publish_table(history.flight_state_periods(feed.stg), session.new_run_dir(feed.spark, "history") + "/flight_states")


def daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close every flight date that is due, and show how later records restate its figures."""
    feed = Feed(spark, data_dir)
    days = closing.ClosedDays.create(feed.spark, session.new_run_dir(feed.spark, "closing"))
    days.close(feed.flat)
    return days.restatements(feed.flat)


def estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far estimated arrival times miss the actual ones, by hours ahead."""
    return history.estimate_accuracy(Feed(spark, data_dir).stg)


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.status_transition_counts(Feed(spark, data_dir).stg)


# --- ground operations and network -----------------------------------------------------------------------

def gate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.gate_conflicts(Feed(spark, data_dir).physical_wide)


def aircraft_rotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.aircraft_rotations(Feed(spark, data_dir).physical_wide)


def route_delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late arrivals and the late departures that follow them, over the feed that reports aircraft."""
    return operations.route_delay_propagation(Feed(spark, data_dir, records="tracked_flights").physical_wide)


def delay_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the delays that aircraft carry from leg to leg began, over the feed that reports aircraft."""
    return operations.delay_root_causes(Feed(spark, data_dir, records="tracked_flights").physical_wide)


def connection_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.connection_opportunities(Feed(spark, data_dir).physical_wide)


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.airport_hub_rank(Feed(spark, data_dir).physical_wide)


def route_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.route_reachability(Feed(spark, data_dir).physical_wide)


def airline_code_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.airline_code_clusters(Feed(spark, data_dir).stg)


# --- approximate answers and sampling ---------------------------------------------------------------------

def delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.delay_quantiles_approx(Feed(spark, data_dir).physical_wide)


def distinct_listings_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.distinct_listings_approx(Feed(spark, data_dir).stg)


def heavy_hitter_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.heavy_hitter_routes_approx(Feed(spark, data_dir).stg)


def stratified_record_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.stratified_record_sample(Feed(spark, data_dir).raw)


# --- streaming --------------------------------------------------------------------------------------------
# The stream sources read the table files of the data folder; a landing directory that receives new files
# works the same way.

FILES_PER_TRIGGER = 64

def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the landing zone's pages as a stream into a copy of the raw table; returns the final table."""
    feed = Feed(spark, data_dir)
    job = stream_landing.StreamingIngestion(feed.spark, session.new_run_dir(feed.spark, "stream_ingest"),
                                            feed.runs, feed.watermarks)
    job.start_from(feed.raw)
    return job.run(stream_landing.page_stream(
        feed.spark, table_pattern(tables.table_path(data_dir, "api_pages")), "*.parquet", FILES_PER_TRIGGER), feed.pages)


def _raw_stream(feed: Feed, data_dir: str) -> DataFrame:
    return live.raw_record_stream(feed.spark, table_pattern(tables.table_path(data_dir, "raw_flights")), "*.parquet", FILES_PER_TRIGGER)


def status_board_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = Feed(spark, data_dir)
    return live.status_board_upsert(_raw_stream(feed, data_dir), session.new_run_dir(feed.spark, "status_board"))


def stream_airport_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = Feed(spark, data_dir)
    return live.stream_airport_movements(_raw_stream(feed, data_dir),
                                         session.new_run_dir(feed.spark, "airport_movements"))


def stream_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = Feed(spark, data_dir)
    return live.stream_delay_alerts(_raw_stream(feed, data_dir), session.new_run_dir(feed.spark, "delay_alerts"))


# --- incremental fact refresh ---------------------------------------------------------------------------

class IncrementalRefresh:
    """Build staging and fact, land the landing zone, then refresh only the touched flight dates."""

    def __init__(self, feed: Feed):
        self.feed = feed
        self.root = session.new_run_dir(feed.spark, "fact_incremental")
        self.staging_path = f"{self.root}/staging/stg_flights"
        self.fact_path = f"{self.root}/marts/fact_flight"
        self.raw_path = f"{self.root}/raw/flights_raw"

    def run(self) -> DataFrame:
        feed, spark, root = self.feed, self.feed.spark, self.root
        incremental.write_staging(feed.raw, self.staging_path)
        incremental.write_fact(incremental.read_staging(spark, self.staging_path), self.fact_path,
                               F.lit(dt.datetime.now(dt.timezone.utc)))
        landing.write_raw_table(feed.raw, self.raw_path)
        winners = landing.batch_winners(feed.envelopes, feed.runs)
        landed = landing.raw_land(feed.envelopes, feed.runs)
        new_rows = marts.publish_table(landing.replacement(feed.raw, landed, winners)[1], f"{root}/landing/new_rows")
        landing.replace_batches(spark, self.raw_path, new_rows, winners)
        incremental.refresh(spark, self.staging_path, self.fact_path, winners, new_rows,
                            f"{root}/landing/affected_dates", F.lit(dt.datetime.now(dt.timezone.utc)))
        return incremental.read_fact(spark, self.fact_path).select(*incremental.INCREMENTAL_COLUMNS)

    def raw_after(self) -> DataFrame:
        return landing.read_raw_table(self.feed.spark, self.raw_path)


def fact_flight_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact after landing the landing zone, refreshed only for the flight dates the landing touched."""
    return IncrementalRefresh(Feed(spark, data_dir)).run()


# --- learning ---------------------------------------------------------------------------------------------

def delay_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.delay_prediction(Feed(spark, data_dir).operating_wide)


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.cancellation_risk(Feed(spark, data_dir).operating_wide)
