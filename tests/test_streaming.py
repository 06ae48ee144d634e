"""Streaming results equal batch computations over the whole feed, and a
restarted or replayed stream adds nothing."""

import collections
import datetime as dt
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from sitepulse.functions import mean_half_up
from sitepulse.plans import gold, silver
from sitepulse.schemas import RAW_SENSOR_EVENTS
from sitepulse.sources import landing, read_raw_tables
from sitepulse.streaming import events as stream


def _rows(df, digits=6):
    def norm(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else round(v, digits)
        return v
    return collections.Counter(tuple(norm(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def streamed(spark, odd):
    root = tempfile.mkdtemp(prefix="sitepulse-stream-")
    raw = read_raw_tables(spark, odd)
    # Half of the feed, then all of it, with many files to a window.
    feed = raw.events.repartition(12)
    registers = silver.silver_devices(raw.devices), silver.silver_sites(raw.sites)
    stream.stream_feed(feed.where("received_at < timestamp_ntz'2025-03-09 10:30:00'"), *registers, root)
    return raw, stream.stream_feed(feed, *registers, root), root


@pytest.fixture(scope="module")
def first(streamed):
    raw, _, _ = streamed
    return stream.first_arrivals(raw.events)


def test_silver_equals_unfilled_batch(streamed):
    raw, ledger, _ = streamed
    devices = silver.silver_devices(raw.devices)
    got = stream.stream_silver_events(ledger)
    want = silver.silver_events_unfilled(raw.events, devices)
    assert _rows(got) == _rows(want)


def test_late_rows(streamed, first):
    _, ledger, _ = streamed
    late = first.where(F.col("received_at") > F.timestamp_add("HOUR", F.lit(3), gold.hour_of("_ts")))
    assert _rows(stream.stream_late_rows(ledger)) == _rows(late.select(*RAW_SENSOR_EVENTS.fieldNames()))


def test_hourly_health(streamed, first):
    raw, ledger, _ = streamed
    ok = stream._cleaned(first.where(F.col("received_at") <= F.timestamp_add("HOUR", F.lit(3), gold.hour_of("_ts"))))
    final = F.timestamp_add("HOUR", F.lit(3), gold.hour_of("_ts")) < raw.events.agg(F.max("received_at")).scalar()
    want = ok.where(final).groupBy(gold.hour_of("_ts").alias("hour"), "site_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(F.coalesce("alert_flag", F.lit(False))).alias("alert_count"),
        mean_half_up("temperature_c").alias("avg_temperature_c"),
        mean_half_up("battery_pct").alias("avg_battery_pct"),
        mean_half_up("signal_strength").alias("avg_signal_strength_dbm"),
    )
    got = stream.stream_site_hourly_health(ledger)
    assert _rows(got) == _rows(want)
    # Each (hour, site) is emitted once.
    assert got.count() == got.select("hour", "site_id").distinct().count()


def test_device_counts_and_alert_feed(streamed, first):
    raw, ledger, _ = streamed
    want = first.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.coalesce("alert_flag", F.lit(False))).alias("total_alerts"),
        F.max("_ts").alias("last_event_ts"), F.max("received_at").alias("last_received_at"))
    assert _rows(stream.stream_device_alert_counts(ledger)) == _rows(want)
    feed = stream.stream_alert_feed(ledger)
    assert feed.count() == first.where(F.col("alert_flag")).count()


def test_restart_adds_nothing(spark, streamed):
    raw, ledger, root = streamed
    before = ledger.read("accepted").count()
    # Land the first window again (a re-delivered file) and restart.
    landing.land_event_feed(raw.events.limit(50), f"{root}/landing/sensor_events", window_hours=10_000)
    registers = silver.silver_devices(raw.devices), silver.silver_sites(raw.sites)
    outputs = ("silver_events", "late_rows", "alert_feed", "hourly_health")
    rows = [ledger.read(name).count() for name in outputs]
    stream.run_event_stream(f"{root}/landing/sensor_events", f"{root}/state", *registers)
    assert ledger.read("accepted").count() == before and [ledger.read(name).count() for name in outputs] == rows


def test_appended_events_keep_the_register_of_their_time(spark, sf0001, scratch_dir):
    raw = read_raw_tables(spark, sf0001)
    sites = silver.silver_sites(raw.sites)
    devices = silver.silver_devices(raw.devices)
    early = raw.events.where("received_at < timestamp_ntz'2025-03-06'")
    before = _rows(stream.stream_silver_events(stream.stream_feed(early, devices, sites, scratch_dir)))
    retired = devices.withColumn("status", F.lit("inactive"))
    after = _rows(stream.stream_silver_events(stream.stream_feed(raw.events.where("received_at < timestamp_ntz'2025-03-08'"), retired, sites, scratch_dir)))
    assert before and before <= after and after != before


def test_an_empty_feed_gives_empty_tables(spark, sf0001, scratch_dir):
    raw = read_raw_tables(spark, sf0001)
    ledger = stream.stream_feed(raw.events.limit(0), silver.silver_devices(raw.devices), silver.silver_sites(raw.sites), scratch_dir)
    assert stream.stream_silver_events(ledger).count() == stream.stream_site_hourly_health(ledger).count() == 0


def test_readings_seen_before_are_left_out_without_a_join(spark):
    # Made-up readings: "a" was accepted before, "b" comes twice.
    reading = ("2025-03-03 10:00:00", "d", "s", 20.0, None, -60.0, False, None)
    table = lambda *rows: spark.createDataFrame(
        [(i, *reading, dt.datetime(2025, 3, 3, hour), f"{hour}.csv") for i, hour in rows], RAW_SENSOR_EVENTS)
    new = stream.first_arrivals(table(("a", 12), ("b", 14), ("b", 13)), table(("a", 11)))
    assert [(r.event_id, r.src_file) for r in new.collect()] == [("b", "13.csv")]
    assert "Join" not in new._jdf.queryExecution().optimizedPlan().toString()


def test_streamed_events_are_not_shuffled_to_look_up_their_device(spark, odd):
    raw = read_raw_tables(spark, odd)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # As with a register too large for Spark to broadcast by itself.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        rows = stream._silver_rows(stream.first_arrivals(raw.events), silver.silver_devices(raw.devices))
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
