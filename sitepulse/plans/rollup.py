"""Sums of events from which every dashboard and BI figure comes.

A row holds the events of one date, site, device and alert type, so charts over
any of these read a table that grows with devices and days, not with readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sitepulse.functions import scaled_long
from sitepulse.operators import clean
from sitepulse.plans import silver
from sitepulse.sources import sinks

KEYS = ("date", "site_id", "device_id", "alert_type")


def _sums() -> list:
    return [
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("alert_flag")).alias("alerts"),
        F.coalesce(F.sum(scaled_long("battery_pct")), F.lit(0)).alias("battery_sum"),
        F.count("battery_pct").alias("battery_count"),
    ]


def event_sums(events: DataFrame) -> DataFrame:
    """Events, alerts and the sum and count of battery levels of clean events, per ``KEYS``."""
    return events.withColumn("date", F.to_date("event_ts")).groupBy(*KEYS).agg(*_sums())


def filled_event_sums(raw_events: DataFrame, path: str) -> DataFrame:
    """``event_sums`` of the clean events, straight from the raw ones.

    One grouping of the deduplicated feed gives the sums and, per site, how
    often each battery level occurs; only this small table is written, to
    ``path``.  The medians come from its second part, and each missing level adds
    its site's median to the sums of the first."""
    readings = silver.valid_readings(raw_events).transform(silver.normalize_alerts)
    columns = [F.to_date("event_ts").alias("date"), "site_id", "device_id", "alert_type", "battery_pct", "alert_flag"]
    readings = readings.select(*columns, F.col("battery_pct").alias("level"))
    grouped = readings.groupingSets([[*KEYS], ["site_id", "level"]], *KEYS, "level").agg(
        F.grouping("date").alias("by_level"), *_sums()
    )
    sinks.replace_parquet(grouped, path)
    written = raw_events.sparkSession.read.schema(grouped.schema).parquet(path)
    levels = written.where("by_level = 1").select("site_id", F.col("level").alias("battery_pct"), "events")
    medians, fallback = clean.median_fills(levels, "site_id", "battery_pct", "events", few_values=True)
    sums = written.where("by_level = 0").join(medians.withColumnRenamed("site_id", "_site"), F.col("site_id").eqNullSafe(F.col("_site")), "left")
    fill = scaled_long(F.coalesce("_group_median", fallback))
    missing = F.when(fill.isNotNull(), F.col("events") - F.col("battery_count")).otherwise(0)
    return sums.select(
        *KEYS, "events", "alerts",
        (F.col("battery_sum") + F.coalesce(fill, F.lit(0)) * missing).alias("battery_sum"),
        (F.col("battery_count") + missing).alias("battery_count"),
    )
