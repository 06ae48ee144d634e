"""Batched upkeep equals the one-shot jobs, survives a stop and ignores
replayed batches."""

import collections
import math
import pathlib

from pyspark.sql import functions as F

from sitepulse import jobs
from sitepulse.plans import incremental, silver
from sitepulse.schemas import LOAD_STAMP
from sitepulse.sources import read_raw_tables


def _rows(df, digits=6):
    def norm(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else round(v, digits)
        return v
    return collections.Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_events_merge_equals_full_clean(spark, sf001, scratch_dir):
    merged = jobs.silver_events_merge(spark, sf001, scratch_dir, batch_days=3)
    full = jobs.silver_sensor_events(spark, sf001).drop(LOAD_STAMP)
    assert _rows(merged) == _rows(full)


def test_merge_replay_and_restart(spark, odd, scratch_dir):
    raw = read_raw_tables(spark, odd)
    ledger = incremental.BatchLedger(spark, scratch_dir)
    tagged = incremental.event_batches(raw.events, 5)
    ids = sorted(r._batch for r in tagged.select("_batch").distinct().collect())
    first = tagged.where(F.col("_batch") == ids[0]).drop("_batch")
    incremental.fold_event_batch(ledger, first, ids[0])
    before = ledger.read("accepted").count()
    # Replaying a committed batch changes nothing.
    incremental.fold_event_batch(ledger, first, ids[0])
    assert ledger.read("accepted").count() == before
    # A batch whose files were written but never committed is invisible and
    # is redone in full.
    second = tagged.where(F.col("_batch") == ids[1]).drop("_batch")
    partial = silver.valid_readings(second).limit(5).withColumn("battery_pct_is_null", F.lit(True))
    incremental.write_batch(partial.withColumn("_day", incremental.reading_day()), ledger.path("accepted"),
                             ids[1], by=("_day",))
    assert ledger.read("accepted").count() == before
    incremental.run_event_batches(ledger, raw.events, 5)
    devices = silver.silver_devices(raw.devices)
    merged = incremental.merged_silver_events(ledger, devices)
    full = jobs.silver_sensor_events(spark, odd).drop(LOAD_STAMP)
    assert _rows(merged) == _rows(full)


def test_daily_kpis_incremental(spark, sf001, scratch_dir):
    inc = jobs.site_daily_kpis_incremental(spark, sf001, scratch_dir, batch_days=3)
    assert _rows(inc) == _rows(jobs.site_daily_kpis(spark, sf001))


def test_devices_upsert(spark, odd, scratch_dir):
    up = jobs.silver_devices_upsert(spark, odd, scratch_dir, lines_per_batch=40)
    assert _rows(up) == _rows(jobs.silver_devices(spark, odd).drop(LOAD_STAMP))


def test_grown_feed_gives_the_one_shot_result(spark, odd, scratch_dir):
    """Half of the rows first, then all of them over the same state: windows
    that have grown are merged again, and none of their rows is lost."""
    raw = read_raw_tables(spark, odd)
    ledger = incremental.BatchLedger(spark, f"{scratch_dir}/events")
    half = raw.events.where(F.pmod(F.xxhash64("event_id", "received_at"), F.lit(2)) == 0)
    incremental.run_event_batches(ledger, half, 5)
    incremental.run_event_batches(ledger, raw.events, 5)
    assert not incremental.new_batches(ledger, incremental.event_batches(raw.events, 5))
    merged = incremental.merged_silver_events(ledger, silver.silver_devices(raw.devices))
    assert _rows(merged) == _rows(jobs.silver_sensor_events(spark, odd).drop(LOAD_STAMP))
    kpis = incremental.incremental_daily_kpis(ledger, silver.silver_sites(raw.sites))
    assert _rows(kpis) == _rows(jobs.site_daily_kpis(spark, odd))

    register = incremental.BatchLedger(spark, f"{scratch_dir}/devices")
    incremental.run_device_batches(register, raw.devices.where("src_line % 2 = 0"))
    incremental.run_device_batches(register, raw.devices)
    assert _rows(incremental.upserted_devices(register)) == _rows(jobs.silver_devices(spark, odd).drop(LOAD_STAMP))


def test_feed_without_rows_or_valid_times(spark, odd, scratch_dir):
    raw = read_raw_tables(spark, odd)
    ledger = incremental.BatchLedger(spark, scratch_dir)
    devices = silver.silver_devices(raw.devices)
    incremental.run_event_batches(ledger, raw.events.where(F.lit(False)))
    assert incremental.merged_silver_events(ledger, devices).count() == 0
    incremental.run_event_batches(ledger, raw.events.withColumn("event_ts", F.lit("not-a-time")), batch_days=1000)
    assert incremental.merged_silver_events(ledger, devices).count() == 0


def test_stored_events_follow_medians_and_register_without_rewriting_all(spark, odd, scratch_dir):
    raw = read_raw_tables(spark, odd)
    ledger = incremental.BatchLedger(spark, scratch_dir)
    devices = silver.silver_devices(raw.devices)

    def parts() -> dict[str, set[str]]:
        found = collections.defaultdict(set)
        for file in pathlib.Path(ledger.path(incremental.MERGED_EVENTS)).glob("batch=*/*.parquet"):
            found[file.parent.name].add(file.name)
        return found

    early = raw.events.where("received_at < timestamp_ntz'2025-03-09'")
    incremental.run_event_batches(ledger, early, 30)
    incremental.store_merged_events(ledger, devices)
    before = parts()
    incremental.run_event_batches(ledger, raw.events, 30)
    stored = incremental.store_merged_events(ledger, devices)
    assert _rows(stored) == _rows(jobs.silver_sensor_events(spark, odd).drop(LOAD_STAMP))
    assert {name for name, files in before.items() if files != parts()[name]} == {f"batch={incremental.FILLED_PART}"}
    retired = devices.withColumn("status", F.lit("inactive"))
    assert _rows(incremental.store_merged_events(ledger, retired)) == _rows(incremental.merged_silver_events(ledger, retired))
