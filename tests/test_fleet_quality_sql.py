"""Fleet and data-quality reports agree with their reference SQL."""

import pytest

from sitepulse import jobs
from sitepulse.plans import fleet, gold, pipeline, quality

from compare import assert_same_rows

CASES = [
    ("device_last_seen", fleet.DEVICE_LAST_SEEN_SQL),
    ("silent_devices", fleet.SILENT_DEVICES_SQL),
    ("inactive_device_activity", fleet.INACTIVE_DEVICE_ACTIVITY_SQL),
    ("device_anomalies_24h", fleet.DEVICE_ANOMALIES_24H_SQL),
    ("device_battery_trend", fleet.DEVICE_BATTERY_TREND_SQL),
    ("device_reporting_gaps", fleet.DEVICE_REPORTING_GAPS_SQL),
    ("firmware_alert_rates", fleet.FIRMWARE_ALERT_RATES_SQL),
    ("hourly_alert_profile", fleet.HOURLY_ALERT_PROFILE_SQL),
    ("raw_quality_profile", quality.RAW_QUALITY_PROFILE_SQL),
    ("raw_events_from_non_active", quality.RAW_EVENTS_FROM_NON_ACTIVE_SQL),
    ("orphan_references", quality.ORPHAN_REFERENCES_SQL),
    ("device_site_mismatch", quality.DEVICE_SITE_MISMATCH_SQL),
    ("conflicting_event_ids", quality.CONFLICTING_EVENT_IDS_SQL),
    ("silver_column_profile", quality.SILVER_COLUMN_PROFILE_SQL),
    ("dimension_duplicates_report", quality.DIMENSION_DUPLICATES_REPORT_SQL),
    ("landing_file_audit", quality.LANDING_FILE_AUDIT_SQL),
    ("late_arrivals", quality.LATE_ARRIVALS_SQL),
    ("device_install_age_report", fleet.DEVICE_INSTALL_AGE_REPORT_SQL),
    ("alert_incidents", fleet.ALERT_INCIDENTS_SQL),
    ("site_kpi_versions", gold.SITE_KPI_VERSIONS_SQL),
    ("silver_rule_checks", quality.SILVER_RULE_CHECKS_SQL),
    ("gold_views_check", pipeline.GOLD_VIEWS_CHECK_SQL),
    ("stage_commands", pipeline.STAGE_COMMANDS_SQL),
]

# The least-squares slope is compared to 4 decimals: two engines sum the
# co-moments in different orders.
DIGITS = {"device_battery_trend": 4}


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, scale):
    import os
    src = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(getattr(jobs, name)(spark, src), src, sql, digits=DIGITS.get(name, 6))
