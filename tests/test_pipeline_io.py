"""Landing, refresh, partitioned write, catalog and the daily run, each
written to a fresh scratch folder and checked by reading back."""

import collections
import pathlib

import pytest
from pyspark.sql import functions as F

from sitepulse import jobs
from sitepulse.plans import gold, pipeline
from sitepulse.rules import MISSING_TOKENS
from sitepulse.schemas import LOAD_STAMP
from sitepulse.sources import landing, read_raw_tables


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_landing_round_trip(spark, odd, scratch_dir):
    raw = read_raw_tables(spark, odd)
    report = {r.table_name: r.rows_landed for r in jobs.bronze_landing(spark, odd, scratch_dir).collect()}
    assert report == {"site_master": raw.sites.count(), "devices": raw.devices.count(),
                      "sensor_events": raw.events.count()}
    back = landing.scan_landed(spark, scratch_dir, "sensor_events")
    # Empty text reads back as null, NaN as null; everything else is unchanged.
    def norm(df):
        return df.select(*[
            (F.when((F.col(c) == "") | F.col(c).isin(*MISSING_TOKENS), None).otherwise(F.col(c)) if t == "string"
             else (F.when(F.isnan(c), None).otherwise(F.col(c)) if t == "double" else F.col(c))).alias(c)
            for c, t in df.dtypes])
    assert _rows(norm(back)) == _rows(norm(raw.events))
    sites_back = landing.scan_landed(spark, scratch_dir, "site_master")
    assert _rows(norm(sites_back)) == _rows(norm(raw.sites))
    # File order is kept.
    lines = [r.src_line for r in landing.read_landed_text(spark, landing.raw_path(scratch_dir, "devices"))
             .select(F.col("src_line").cast("long")).collect()]
    assert lines == sorted(lines)


def test_manifest_counts_missing(spark, sf0001, scratch_dir):
    raw = read_raw_tables(spark, sf0001)
    landing.land_table(raw.devices, scratch_dir, "devices")
    out = {r.table_name: r for r in landing.manifest(spark, scratch_dir).collect()}
    assert out["devices"].present and out["devices"].row_count == raw.devices.count()
    assert out["devices"].size_mib > 0
    assert not out["sensor_events"].present and out["sensor_events"].row_count is None


def test_landed_scan_tokens(spark, scratch_dir):
    # Made-up landed rows with missing-value tokens and junk numbers.
    path = f"{scratch_dir}/raw/sensor_events"
    text = spark.createDataFrame(
        [("E1", "2025-03-03 10:00:00", "D", "S", "NA", "12.5", "abc", "TRUE", "None", "2025-03-03 10:00:01.5", "f"),
         ("E2", "x", "D", "S", "1", "N/A", "-50", "false", "offline", "junk", "f")],
        "event_id string, event_ts string, device_id string, site_id string, temperature_c string, "
        "battery_pct string, signal_strength string, alert_flag string, alert_type string, received_at string, "
        "src_file string").select("src_file", "received_at", "alert_type", "alert_flag", "signal_strength",
                                  "battery_pct", "temperature_c", "site_id", "device_id", "event_ts", "event_id")
    text.write.option("header", True).csv(path)
    typed = {r.event_id: r for r in landing.scan_landed(spark, scratch_dir, "sensor_events").collect()}
    assert typed["E1"].temperature_c is None and typed["E1"].battery_pct == 12.5
    assert typed["E1"].signal_strength is None and typed["E1"].alert_flag is True
    assert typed["E1"].alert_type is None and typed["E1"].received_at.microsecond == 500000
    assert typed["E2"].alert_flag is False and typed["E2"].received_at is None
    fails = {r.column_name: r.failed_fields for r in landing.parse_failures(
        landing.read_landed_text(spark, path), landing.RAW_SCHEMAS["sensor_events"]).collect()}
    assert fails["signal_strength"] == 1 and fails["received_at"] == 1 and fails["temperature_c"] == 0


def test_refresh_and_partitioned_rerun(spark, sf0001, scratch_dir):
    raw = read_raw_tables(spark, sf0001)
    rep = {r.table_name: r.rows_written for r in pipeline.silver_refresh(raw, scratch_dir).collect()}
    direct = jobs.silver_sensor_events(spark, sf0001)
    assert rep["silver_sensor_events"] == direct.count()
    written = pipeline.read_silver(spark, scratch_dir)["silver_sensor_events"].drop(LOAD_STAMP)
    assert _rows(written) == _rows(direct.drop(LOAD_STAMP))
    path = f"{scratch_dir}/partitioned"
    stale = direct.withColumn("event_date", F.lit("1999-01-01"))
    pipeline.silver_events_partitioned(stale, path)
    out = {r.event_date: r.row_count for r in pipeline.silver_events_partitioned(direct, path).collect()}
    assert "1999-01-01" not in out and sum(out.values()) == direct.count()


def test_readers_see_three_tables_of_one_run(spark, sf0001, odd, scratch_dir, monkeypatch):
    def stamps():
        return {r[0] for t in pipeline.read_silver(spark, scratch_dir).values() for r in t.select(LOAD_STAMP).distinct().collect()}

    raw = read_raw_tables(spark, sf0001)
    pipeline.silver_refresh(raw, scratch_dir, at="first")
    reader = pipeline.read_silver(spark, scratch_dir)["silver_sensor_events"]
    before = reader.count()
    with monkeypatch.context() as broken:
        # The refresh stops after two of its tables.
        broken.setattr(pipeline.silver, "silver_events", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            pipeline.silver_refresh(read_raw_tables(spark, odd), scratch_dir, at="stopped")
    assert stamps() == {"first"}
    pipeline.silver_refresh(read_raw_tables(spark, odd), scratch_dir, at="second")
    assert stamps() == {"second"} and reader.count() == before
    pipeline.silver_refresh(raw, scratch_dir, at="third")
    assert stamps() == {"third"} and len(list(pathlib.Path(scratch_dir).glob("tables_*"))) == 2


def test_files_of_a_partitioned_table_follow_its_size(spark, sf0001, scratch_dir):
    events = jobs.silver_sensor_events(spark, sf0001).repartition(24)
    pipeline.silver_events_partitioned(events, f"{scratch_dir}/by_date")
    dates = list(pathlib.Path(scratch_dir, "by_date").glob("event_date=*"))
    assert len(dates) > 5 and all(len(list(d.glob("*.parquet"))) == 1 for d in dates)


def test_catalog_views_match_dataframes(spark, sf0001, scratch_dir):
    raw = read_raw_tables(spark, sf0001)
    pipeline.silver_refresh(raw, f"{scratch_dir}/silver")
    first = _rows(pipeline.catalog_publish(spark, "sp_test", f"{scratch_dir}/silver"))
    again = _rows(pipeline.catalog_publish(spark, "sp_test", f"{scratch_dir}/silver"))
    assert first == again
    s = jobs.silver_tables(spark, sf0001)
    assert _rows(spark.table("sp_test.vw_site_daily_kpis")) == _rows(gold.site_daily_kpis(s.events, s.sites))
    assert _rows(spark.table("sp_test.vw_site_hourly_health")) == _rows(gold.site_hourly_health(s.events, s.sites))
    assert _rows(spark.table("sp_test.vw_device_alert_summary")) == _rows(
        gold.device_alert_summary(s.events, s.devices))
    assert _rows(spark.table("sp_test.vw_abnormal_activity_24h")) == _rows(
        gold.abnormal_activity_24h(gold.site_daily_kpis(s.events, s.sites)))
    assert "_silver_loaded_at" not in spark.table("sp_test.silver_sensor_events").columns


def test_daily_run_resumes_a_stopped_run_and_starts_anew_after_a_finished_one(spark, sf0001, scratch_dir, monkeypatch):
    raw = read_raw_tables(spark, sf0001)
    full = _rows(pipeline.daily_batch_run(raw, f"{scratch_dir}/a"))
    assert {k[0] for k in full} == {"bronze", "silver", "gold", "dashboard"}

    root = f"{scratch_dir}/b"
    half = pipeline.RawTables(sites=raw.sites, devices=raw.devices, events=raw.events.where("received_at < '2025-03-09'"))
    pipeline.daily_batch_run(half, root)
    with monkeypatch.context() as broken:
        broken.setattr(pipeline, "gold_materialize", lambda *args: 1 / 0)
        with pytest.raises(pipeline.StageFailed, match="gold"):
            pipeline.daily_batch_run(raw, root)
    with monkeypatch.context() as watched:
        # The stopped run had refreshed silver, so that is not done again.
        watched.setattr(pipeline, "silver_refresh", lambda *args: 1 / 0)
        assert _rows(pipeline.daily_batch_run(raw, root)) == full


def test_mirrored_sink_and_catalog_steps(spark, sf0001, scratch_dir):
    from sitepulse.sources import sinks
    raw = read_raw_tables(spark, sf0001)
    sinks.replace_parquet_mirrored(raw.sites, f"{scratch_dir}/a", f"{scratch_dir}/b")
    assert _rows(spark.read.parquet(f"{scratch_dir}/a")) == _rows(spark.read.parquet(f"{scratch_dir}/b")) == _rows(raw.sites)
    pipeline.silver_refresh(raw, f"{scratch_dir}/silver")
    pipeline.external_tables(spark, "sp_steps", f"{scratch_dir}/silver")
    pipeline.external_tables(spark, "sp_steps", f"{scratch_dir}/silver")
    views = pipeline.gold_view_catalog(spark, "sp_steps")
    assert len(views) == 4
    assert spark.table("sp_steps.silver_sites").count() == pipeline.read_silver(spark, f"{scratch_dir}/silver")[
        "silver_sites"].count()


def test_refresh_keeps_the_readings_of_a_device_and_day_together(spark, sf0001, scratch_dir):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    try:
        # Small partitions stay apart, as those of a large table do.
        spark.conf.set(setting, "false")
        jobs.silver_refresh(spark, sf0001, scratch_dir)
    finally:
        spark.conf.set(setting, before)
    events = pipeline.read_silver(spark, scratch_dir)["silver_sensor_events"].withColumn("file", F.input_file_name())
    assert events.select("file").distinct().count() > 1
    assert events.groupBy("device_id", "event_date").agg(F.countDistinct("file").alias("files")).where("files > 1").isEmpty()
    want = jobs.silver_sensor_events(spark, sf0001).drop(LOAD_STAMP)
    assert _rows(events.select(*want.columns)) == _rows(want)
