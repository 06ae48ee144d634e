"""Silver and gold jobs agree with their reference SQL on the sf0.01 tables
and on the small table copy with nulls, repeats and repeated keys."""

import pytest

from sitepulse import jobs
from sitepulse.plans import gold, silver
from sitepulse.schemas import LOAD_STAMP

from compare import assert_same_rows

CASES = [
    ("silver_sites", silver.SILVER_SITES_SQL),
    ("silver_devices", silver.SILVER_DEVICES_SQL),
    ("silver_sensor_events", silver.SILVER_SENSOR_EVENTS_SQL),
    ("site_daily_kpis", gold.SITE_DAILY_KPIS_SQL),
    ("site_hourly_health", gold.SITE_HOURLY_HEALTH_SQL),
    ("device_alert_summary", gold.DEVICE_ALERT_SUMMARY_SQL),
    ("site_baseline", gold.SITE_BASELINE_SQL),
    ("latest_day_kpis", gold.LATEST_DAY_KPIS_SQL),
    ("abnormal_activity_24h", gold.ABNORMAL_ACTIVITY_24H_SQL),
    ("hourly_health_preview", gold.HOURLY_HEALTH_PREVIEW_SQL),
    ("region_daily_kpis", gold.REGION_DAILY_KPIS_SQL),
    ("anomaly_history", gold.ANOMALY_HISTORY_SQL),
    ("site_signal_coverage", gold.SITE_SIGNAL_COVERAGE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_sf001(spark, sf001, name, sql):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, sf001, sql, drop=(LOAD_STAMP,))


@pytest.mark.parametrize("name,sql", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_matches_sql_odd(spark, odd, name, sql):
    df = getattr(jobs, name)(spark, odd)
    assert_same_rows(df, odd, sql, drop=(LOAD_STAMP,))
