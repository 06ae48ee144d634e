"""Plan properties: results do not depend on the partition count, no Python
row UDF sits on any job's path, scans read only the columns a job uses."""

import collections
import contextlib
import io

import pytest

from sitepulse import jobs


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("name", ["site_daily_kpis", "device_alert_summary", "dashboard_datasets",
                                  "device_reporting_gaps", "region_daily_kpis"])
def test_independent_of_partition_count(spark, sf001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _rows(getattr(jobs, name)(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = _rows(getattr(jobs, name)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


PLAN_JOBS = [
    "silver_sensor_events", "site_hourly_health", "device_alert_summary", "site_daily_kpis",
    "abnormal_activity_24h", "kpi_cards", "top_alert_devices", "battery_by_type", "device_last_seen",
    "device_battery_trend", "device_reporting_gaps", "raw_quality_profile", "landing_file_audit",
    "late_arrivals", "reading_anomaly_scores", "approx_unique_devices_daily", "reading_quantiles_by_site",
]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_row_udfs(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for op in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert op not in plan, (name, op)


def test_heavy_hitters_use_arrow_batches(spark, sf0001):
    plan = _plan(jobs.approx_top_alert_devices(spark, sf0001))
    assert "MapInPandas" in plan and "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.landing_file_audit(spark, sf0001))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("temperature_c" not in s and "alert_type" not in s for s in schemas)
    plan = _plan(jobs.top_alert_devices(spark, sf0001))
    assert "TakeOrderedAndProject" in plan
