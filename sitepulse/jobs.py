"""Entry points: one function per job, each taking ``(spark, source_dir)``.

``source_dir`` holds the raw tables as Parquet (``site_master.parquet``,
``devices.parquet``, ``sensor_events.parquet``).  Each function reads them,
runs the job's plan and returns the result as a DataFrame; jobs that write
tables put them under the session's workspace (``spark.checkpoint.dir``) and
return a report of what they wrote.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from sitepulse import commands
from sitepulse.operators import approx, clean, perturb
from sitepulse.plans import dashboard, fleet, gold, incremental, models, pipeline, quality, rollup, silver
from sitepulse.schemas import RAW_SCHEMAS
from sitepulse.sources import landing, new_run_root, read_raw_tables, sinks, staged
from sitepulse.streaming import events as stream_events


@dataclass(frozen=True)
class SilverTables:
    sites: DataFrame
    devices: DataFrame
    events: DataFrame


def silver_tables(spark: SparkSession, source_dir: str, at: str | None = None) -> SilverTables:
    """The three silver tables as one lazy plan each, sharing one load stamp."""
    raw = read_raw_tables(spark, source_dir)
    at = at or silver.utc_stamp()
    devices = silver.silver_devices(raw.devices, at)
    return SilverTables(
        sites=silver.silver_sites(raw.sites, at),
        devices=devices,
        events=silver.silver_events(raw.events, devices, at),
    )


def unfilled_tables(spark: SparkSession, source_dir: str) -> SilverTables:
    """The silver tables for jobs that use no battery levels: without the
    median fill, the event feed is read and deduplicated only once."""
    raw = read_raw_tables(spark, source_dir)
    at = silver.utc_stamp()
    devices = silver.silver_devices(raw.devices, at)
    return SilverTables(
        sites=silver.silver_sites(raw.sites, at),
        devices=devices,
        events=silver.silver_events_unfilled(raw.events, devices),
    )


def _unfilled_sums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event sums for charts that show no battery levels."""
    return rollup.event_sums(unfilled_tables(spark, source_dir).events)


def _filled_sums(spark: SparkSession, source_dir: str) -> DataFrame:
    path = f"{new_run_root(spark, 'event_sums')}/event_sums"
    return rollup.filled_event_sums(read_raw_tables(spark, source_dir).events, path)


# -- silver -----------------------------------------------------------------

def silver_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_sites(read_raw_tables(spark, source_dir).sites)


def silver_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_devices(read_raw_tables(spark, source_dir).devices)


def silver_sensor_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the raw event feed into the silver events table (see plans.silver)."""
    return silver_tables(spark, source_dir).events


def silver_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, source_dir)
    return silver.silver_audit(raw.sites, raw.devices, raw.events)


# -- gold -------------------------------------------------------------------

def site_hourly_health(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return gold.site_hourly_health(s.events, s.sites)


def device_alert_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return gold.device_alert_summary(s.events, s.devices)


def site_daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return gold.site_daily_kpis(s.events, s.sites)


def site_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    s = unfilled_tables(spark, source_dir)
    return gold.site_baseline(gold.site_daily_kpis(s.events, s.sites))


def latest_day_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.latest_day_kpis(site_daily_kpis(spark, source_dir))


def abnormal_activity_24h(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.abnormal_activity_24h(site_daily_kpis(spark, source_dir))


def hourly_health_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.hourly_health_preview(site_hourly_health(spark, source_dir))


def site_kpi_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.site_kpi_versions(silver.arrived_readings(read_raw_tables(spark, source_dir).events))


def region_daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    s = unfilled_tables(spark, source_dir)
    return gold.region_daily_kpis(s.events, s.sites)


def anomaly_history(spark: SparkSession, source_dir: str) -> DataFrame:
    s = unfilled_tables(spark, source_dir)
    return gold.anomaly_history(gold.site_daily_kpis(s.events, s.sites))


def site_signal_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.site_signal_coverage(unfilled_tables(spark, source_dir).events)


# -- dashboard --------------------------------------------------------------

def kpi_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.kpi_cards(_unfilled_sums(spark, source_dir))


def top_alert_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.top_alert_devices(_unfilled_sums(spark, source_dir), silver_devices(spark, source_dir))


def daily_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.daily_trend(_unfilled_sums(spark, source_dir), silver_sites(spark, source_dir))


def battery_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.battery_by_type(_filled_sums(spark, source_dir), silver_devices(spark, source_dir))


def battery_by_site(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.battery_by_site(_filled_sums(spark, source_dir), silver_sites(spark, source_dir))


def alert_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.alert_breakdown(_unfilled_sums(spark, source_dir))


def top_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.top_sites(daily_trend(spark, source_dir))


def top_sites_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    trend = daily_trend(spark, source_dir)
    return dashboard.top_sites_trend(trend, dashboard.top_sites(trend))


def dashboard_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    sites, devices = silver_sites(spark, source_dir), silver_devices(spark, source_dir)
    return dashboard.all_datasets(_filled_sums(spark, source_dir), sites, devices)


def bi_rollups(spark: SparkSession, source_dir: str) -> DataFrame:
    sites, devices = silver_sites(spark, source_dir), silver_devices(spark, source_dir)
    return dashboard.bi_rollups(_filled_sums(spark, source_dir), sites, devices)


# -- fleet ------------------------------------------------------------------

def device_last_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    s = unfilled_tables(spark, source_dir)
    return fleet.device_last_seen(s.events, s.devices)


def silent_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    s = unfilled_tables(spark, source_dir)
    return fleet.silent_devices(s.events, s.devices)


def inactive_device_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    s = unfilled_tables(spark, source_dir)
    return fleet.inactive_device_activity(s.events, s.devices)


def device_anomalies_24h(spark: SparkSession, source_dir: str) -> DataFrame:
    return fleet.device_anomalies_24h(unfilled_tables(spark, source_dir).events)


def device_battery_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return fleet.device_battery_trend(silver_tables(spark, source_dir).events)


def device_reporting_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return fleet.device_reporting_gaps(silver_tables(spark, source_dir).events)


def firmware_alert_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    s = unfilled_tables(spark, source_dir)
    return fleet.firmware_alert_rates(s.events, s.devices)


def device_install_age_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = unfilled_tables(spark, source_dir)
    return fleet.device_install_age_report(s.events, s.devices)


def alert_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    return fleet.alert_incidents(unfilled_tables(spark, source_dir).events)


def hourly_alert_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return fleet.hourly_alert_profile(unfilled_tables(spark, source_dir).events)


# -- quality ----------------------------------------------------------------

def silver_rule_checks(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Check the clean events against the rules of the data model; offending
    rows replace the table ``rule_findings`` under ``out_root``."""
    path = f"{out_root or new_run_root(spark, 'rule_checks')}/rule_findings"
    s = silver_tables(spark, source_dir)
    sinks.replace_parquet(quality.rule_findings(s.events, s.sites, s.devices), path)
    checked = silver.valid_readings(read_raw_tables(spark, source_dir).events).count()
    return quality.rule_summary(spark.read.parquet(path), checked)


def raw_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, source_dir)
    return quality.raw_quality_profile(raw.events, raw.devices)


def raw_events_from_non_active(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, source_dir)
    return quality.raw_events_from_non_active(raw.events, raw.devices)


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    s = unfilled_tables(spark, source_dir)
    return quality.orphan_references(s.events, s.sites, s.devices)


def device_site_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    s = unfilled_tables(spark, source_dir)
    return quality.device_site_mismatch(s.events, s.devices)


def conflicting_event_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.conflicting_event_ids(unfilled_tables(spark, source_dir).events)


def silver_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.silver_column_profile(silver_tables(spark, source_dir).events)


def dimension_duplicates_report(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, source_dir)
    return quality.dimension_duplicates_report(raw.sites, raw.devices)


def landing_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.landing_file_audit(read_raw_tables(spark, source_dir).events)


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_arrivals(read_raw_tables(spark, source_dir).events)


# -- sampling and test data ------------------------------------------------

def sample_events(spark: SparkSession, source_dir: str, n: int = 200, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) raw events, chosen by a seeded hash of their content."""
    return perturb.sample_n(read_raw_tables(spark, source_dir).events, n, seed)


def inject_duplicate_events(spark: SparkSession, source_dir: str, n: int = 200, seed: int = 42) -> DataFrame:
    """The raw events plus the rows sample_events picks, once more (test data with repeats)."""
    return perturb.inject_duplicates(read_raw_tables(spark, source_dir).events, n, seed)


def shuffle_events(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """The raw events with a reproducible random sort key, ``shuffle_key``."""
    return perturb.shuffle_rows(read_raw_tables(spark, source_dir).events, seed)


def inject_reading_defects(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """The raw events with 8% of battery levels missing anew and 5% of signals swapped for a sentinel."""
    return perturb.inject_defects(read_raw_tables(spark, source_dir).events, seed)


# -- approximate variants ---------------------------------------------------

def approx_unique_devices_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per (date, site), within about 1%."""
    events = unfilled_tables(spark, source_dir).events
    return events.groupBy(F.to_date("event_ts").alias("date"), "site_id").agg(
        approx.approx_distinct("device_id").alias("approx_unique_devices")
    )


def approx_battery_impute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event cleaning with approximate (rank within 1/10,000) medians for the battery fill."""
    raw = read_raw_tables(spark, source_dir)
    at = silver.utc_stamp()
    devices = silver.silver_devices(raw.devices, at)
    return silver.silver_events(
        raw.events, devices, at,
        impute=lambda df: approx.impute_group_median_approx(df, "battery_pct", "site_id", "battery_pct_is_null"),
    )


def reading_quantiles_by_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of temperature and signal per site."""
    events = unfilled_tables(spark, source_dir).events
    probs = (0.05, 0.5, 0.95)
    agg = events.groupBy("site_id").agg(
        F.count("temperature_c").alias("n_temperature"),
        F.count("signal_strength").alias("n_signal"),
        approx.approx_quantiles("temperature_c", probs).alias("_t"),
        approx.approx_quantiles("signal_strength", probs).alias("_s"),
    )
    return agg.select(
        "site_id", "n_temperature", "n_signal",
        *[F.col("_t")[i].alias(f"temp_p{n}") for i, n in enumerate(("05", "50", "95"))],
        *[F.col("_s")[i].alias(f"signal_p{n}") for i, n in enumerate(("05", "50", "95"))],
    )


def approx_top_alert_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to 20 devices with the most alerts from mergeable Misra-Gries summaries."""
    alerts = clean.filter_alerts(unfilled_tables(spark, source_dir).events)
    top = approx.heavy_hitters(alerts, "device_id", k=2000, top=20)
    return top.withColumnRenamed("approx_count", "approx_alert_count")


# -- quarantine -------------------------------------------------------------

def event_rejects(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the rejected raw rows to a quarantine table and return it."""
    out_root = out_root or new_run_root(spark, "quarantine")
    rejects = quality.event_rejects(read_raw_tables(spark, source_dir).events)
    path = f"{out_root}/event_rejects"
    sinks.replace_parquet(rejects, path)
    return spark.read.parquet(path)


# -- landing, refresh, catalog and the daily run ----------------------------

def _source_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    raw = read_raw_tables(spark, source_dir)
    return {"site_master": raw.sites, "devices": raw.devices, "sensor_events": raw.events}


def bronze_landing(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Land the raw tables as CSV under ``<out_root>/raw/<table>/``."""
    out_root = out_root or new_run_root(spark, "landing")
    return landing.land_tables(_source_tables(spark, source_dir), out_root)


def bronze_manifest(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Land the raw tables, then tally what landed against what was expected."""
    out_root = out_root or new_run_root(spark, "landing")
    landing.land_tables(_source_tables(spark, source_dir), out_root)
    return landing.manifest(spark, out_root)


def landed_events_scan(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Land the event feed as CSV and read it back with types; the count of
    fields that failed to parse goes to ``<out_root>/_reports``."""
    out_root = out_root or new_run_root(spark, "landing")
    landing.land_table(read_raw_tables(spark, source_dir).events, out_root, "sensor_events")
    text = landing.read_landed_text(spark, landing.raw_path(out_root, "sensor_events"))
    schema = RAW_SCHEMAS["sensor_events"]
    sinks.replace_parquet(landing.parse_failures(text, schema), f"{out_root}/_reports/landed_events_parse_failures")
    return landing.typed_scan(text, schema)


def silver_refresh(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    out_root = out_root or new_run_root(spark, "silver")
    return pipeline.silver_refresh(read_raw_tables(spark, source_dir), out_root)


def silver_events_partitioned(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    out_root = out_root or new_run_root(spark, "silver")
    events = silver_tables(spark, source_dir).events
    return pipeline.silver_events_partitioned(events, f"{out_root}/silver_sensor_events")


def gold_materialize(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    out_root = out_root or new_run_root(spark, "gold")
    pipeline.silver_refresh(read_raw_tables(spark, source_dir), f"{out_root}/silver")
    return pipeline.gold_materialize(spark, f"{out_root}/silver", f"{out_root}/gold")


def catalog_publish(spark: SparkSession, source_dir: str, out_root: str | None = None, db: str = "sitepulse") -> DataFrame:
    out_root = out_root or new_run_root(spark, "catalog")
    pipeline.silver_refresh(read_raw_tables(spark, source_dir), f"{out_root}/silver")
    return pipeline.catalog_publish(spark, db, f"{out_root}/silver")


def gold_views_check(spark: SparkSession, source_dir: str, out_root: str | None = None, db: str = "sitepulse") -> DataFrame:
    """Publish the catalog, then compare its gold views with the clean events."""
    out_root = out_root or new_run_root(spark, "catalog")
    catalog_publish(spark, source_dir, out_root, db)
    return pipeline.gold_views_check(spark, db, f"{out_root}/views")


def stage_commands(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Run the four stage commands in order and report what each wrote."""
    out_root = out_root or new_run_root(spark, "stages")
    rows = []
    for stage in pipeline.STAGES:
        status, report = commands.run_command(spark, stage, source_dir, out_root)
        outputs, written = report.agg(F.count(F.lit(1)), F.sum("rows_written")).first() if report is not None else (0, 0)
        rows.append((stage, status, outputs, written))
    return spark.createDataFrame(rows, "stage string, exit_status int, outputs bigint, rows_written bigint")


def daily_batch_run(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    out_root = out_root or new_run_root(spark, "daily")
    return pipeline.daily_batch_run(read_raw_tables(spark, source_dir), out_root)


# -- incremental upkeep -----------------------------------------------------

def silver_devices_upsert(spark: SparkSession, source_dir: str, out_root: str | None = None,
                          lines_per_batch: int = 1_000_000) -> DataFrame:
    """Apply the device register in src_line batches as upserts."""
    ledger = incremental.BatchLedger(spark, out_root or new_run_root(spark, "devices_upsert"))

    def store() -> None:
        incremental.store_table(incremental.upserted_devices(ledger), ledger.path("silver_devices"))

    incremental.run_device_batches(ledger, read_raw_tables(spark, source_dir).devices, lines_per_batch, after_batch=store)
    # Once more, in case the last run stopped between a batch and its table.
    store()
    return spark.read.parquet(ledger.path("silver_devices"))


def silver_events_merge(spark: SparkSession, source_dir: str, out_root: str | None = None,
                        batch_days: int = 4) -> DataFrame:
    """Merge the event feed batch by batch into the silver events table."""
    raw = read_raw_tables(spark, source_dir)
    ledger = incremental.BatchLedger(spark, out_root or new_run_root(spark, "events_merge"))
    devices = staged(silver.silver_devices(raw.devices), "events_merge", "devices")
    incremental.run_event_batches(ledger, raw.events, batch_days,
                                  after_batch=lambda: incremental.store_merged_events(ledger, devices))
    # Once more, in case the last run stopped between a batch and its table.
    return incremental.store_merged_events(ledger, devices)


def site_daily_kpis_incremental(spark: SparkSession, source_dir: str, out_root: str | None = None,
                                batch_days: int = 4) -> DataFrame:
    """Keep the daily KPI table current as event batches land."""
    raw = read_raw_tables(spark, source_dir)
    ledger = incremental.BatchLedger(spark, out_root or new_run_root(spark, "daily_incremental"))
    sites = silver.silver_sites(raw.sites)

    def store() -> None:
        incremental.store_table(incremental.incremental_daily_kpis(ledger, sites), ledger.path("site_daily_kpis"))

    incremental.run_event_batches(ledger, raw.events, batch_days, after_batch=store)
    # Once more, in case the last run stopped between a batch and its table.
    store()
    return spark.read.parquet(ledger.path("site_daily_kpis"))


# -- streaming --------------------------------------------------------------

def _streamed(spark: SparkSession, source_dir: str, out_root: str | None):
    """Land the part of the feed that has not landed yet and stream it through
    the cleaning state; returns the state ledger."""
    raw = read_raw_tables(spark, source_dir)
    devices = staged(silver.silver_devices(raw.devices), "stream", "devices")
    return stream_events.stream_feed(raw.events, devices, silver.silver_sites(raw.sites),
                                     out_root or new_run_root(spark, "stream"))


def stream_silver_events(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    return stream_events.stream_silver_events(_streamed(spark, source_dir, out_root))


def stream_site_hourly_health(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Hourly site health from the event stream, each hour emitted once when final."""
    return stream_events.stream_site_hourly_health(_streamed(spark, source_dir, out_root))


def stream_late_rows(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    return stream_events.stream_late_rows(_streamed(spark, source_dir, out_root))


def stream_device_alert_counts(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    return stream_events.stream_device_alert_counts(_streamed(spark, source_dir, out_root))


def stream_alert_feed(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    return stream_events.stream_alert_feed(_streamed(spark, source_dir, out_root))


# -- models -----------------------------------------------------------------

def device_behaviour_clusters(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    s = unfilled_tables(spark, source_dir)
    return models.device_behaviour_clusters(s.events, s.devices, k)


def alert_type_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return models.alert_type_classifier(s.events, s.devices)


def battery_depletion_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.battery_depletion_forecast(unfilled_tables(spark, source_dir).events)


def reading_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.reading_anomaly_scores(silver_tables(spark, source_dir).events)


def _inherit_docs() -> None:
    """Give each entry point without a docstring the one of the plan
    function of the same name, so help() describes what the job does."""
    sources = (silver, gold, dashboard, fleet, quality, models, pipeline, incremental, stream_events)
    for name, fn in list(globals().items()):
        if not callable(fn) or getattr(fn, "__module__", None) != __name__ or fn.__doc__:
            continue
        for mod in sources:
            src = getattr(mod, name, None)
            if callable(src) and src.__doc__:
                fn.__doc__ = src.__doc__
                break


_inherit_docs()
