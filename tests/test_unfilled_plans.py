"""Jobs that use no battery levels scan the event feed once."""

from __future__ import annotations

import pytest

from sitepulse import jobs


@pytest.mark.parametrize("name", ["alert_breakdown", "hourly_alert_profile", "kpi_cards"])
def test_event_feed_is_scanned_once(spark, sf0001, name):
    leaves = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().optimizedPlan().collectLeaves()
    scans = [leaves.apply(i).output().toString() for i in range(leaves.size())]
    assert sum("event_ts" in columns for columns in scans) == 1


def _joins(plan) -> list[str]:
    """Join conditions of a plan, without those of its subqueries."""
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    own = [plan.condition().toString()] if plan.nodeName() == "Join" else []
    return own + [c for child in children for c in _joins(child)]


def test_median_fill_leaves_events_in_place(spark, sf0001):
    events = jobs.silver_sensor_events(spark, sf0001)
    assert not [c for c in _joins(events._jdf.queryExecution().optimizedPlan()) if "site_id" in c]


def test_approximate_fill_leaves_events_in_place(spark, sf0001):
    events = jobs.approx_battery_impute(spark, sf0001)
    assert not [c for c in _joins(events._jdf.queryExecution().optimizedPlan()) if "site_id" in c]
