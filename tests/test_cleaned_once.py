"""Jobs that read their data many times clean the event feed only once."""

from __future__ import annotations

import pytest

from sitepulse import jobs


@pytest.mark.parametrize("name", ["device_behaviour_clusters", "alert_type_classifier"])
def test_models_are_fitted_on_stored_features(spark, sf0001, name):
    files = getattr(jobs, name)(spark, sf0001).inputFiles()
    assert files and not [f for f in files if "sensor_events" in f]
