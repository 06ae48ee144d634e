"""Row counts reported by the writing jobs agree with their reference SQL."""

import pytest

from sitepulse import jobs
from sitepulse.plans import pipeline, silver
from sitepulse.sources import landing

from compare import assert_same_rows

CASES = [
    ("silver_audit", silver.SILVER_AUDIT_SQL),
    ("silver_refresh", pipeline.SILVER_REFRESH_SQL),
    ("silver_events_partitioned", pipeline.SILVER_EVENTS_PARTITIONED_SQL),
    ("gold_materialize", pipeline.GOLD_MATERIALIZE_SQL),
    ("catalog_publish", pipeline.CATALOG_PUBLISH_SQL),
    ("bronze_landing", pipeline.BRONZE_LANDING_SQL),
    ("daily_batch_run", pipeline.daily_batch_run_sql()),
    ("landed_events_scan", landing.LANDED_EVENTS_SCAN_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, odd, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, sql)
