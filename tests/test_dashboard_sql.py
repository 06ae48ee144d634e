"""Dashboard datasets agree with their reference SQL."""

import pytest

from sitepulse import jobs
from sitepulse.plans import dashboard, rollup
from sitepulse.sources import read_raw_tables

from compare import assert_same_rows

CASES = [
    ("kpi_cards", dashboard.KPI_CARDS_SQL),
    ("top_alert_devices", dashboard.TOP_ALERT_DEVICES_SQL),
    ("daily_trend", dashboard.DAILY_TREND_SQL),
    ("battery_by_type", dashboard.BATTERY_BY_TYPE_SQL),
    ("battery_by_site", dashboard.BATTERY_BY_SITE_SQL),
    ("alert_breakdown", dashboard.ALERT_BREAKDOWN_SQL),
    ("top_sites", dashboard.TOP_SITES_SQL),
    ("top_sites_trend", dashboard.TOP_SITES_TREND_SQL),
    ("dashboard_datasets", dashboard.DASHBOARD_DATASETS_SQL),
    ("bi_rollups", dashboard.BI_ROLLUPS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, sql)


@pytest.mark.parametrize("name", ["dashboard_datasets", "bi_rollups"])
def test_one_scan_of_the_events_and_no_copy_of_them(spark, sf001, scratch_dir, name):
    events = read_raw_tables(spark, sf001).events
    sums = rollup.filled_event_sums(events, f"{scratch_dir}/event_sums")
    assert sums.where("events > 0").count() < events.count()
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "received_at" not in plan and "sensor_events" not in plan and "event_ts" not in plan
