"""Streamed and batched upkeep results agree with their reference SQL."""

import pytest

from sitepulse import jobs
from sitepulse.plans import silver
from sitepulse.streaming import events as stream

from compare import assert_same_rows

CASES = [
    ("stream_silver_events", stream.STREAM_SILVER_EVENTS_SQL),
    ("stream_site_hourly_health", stream.STREAM_SITE_HOURLY_HEALTH_SQL),
    ("stream_late_rows", stream.STREAM_LATE_ROWS_SQL),
    ("stream_device_alert_counts", stream.STREAM_DEVICE_ALERT_COUNTS_SQL),
    ("stream_alert_feed", stream.STREAM_ALERT_FEED_SQL),
    ("silver_devices_upsert", silver.SILVER_DEVICES_SQL),
    ("silver_events_merge", silver.SILVER_SENSOR_EVENTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf0001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf0001), sf0001, sql)
