"""Model-based views: held-out accuracy, nearest-centre assignment and
brute-force checks of the per-device fits and scores."""

import collections
import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitepulse import jobs
from sitepulse.plans import models


@pytest.fixture(scope="module")
def events(spark, sf001):
    return jobs.silver_sensor_events(spark, sf001).cache()


def test_classifier_beats_majority_on_held_out(spark, sf001, events):
    s = jobs.silver_tables(spark, sf001)
    feats = models.alert_features(events, s.devices).where(F.col("alert_type").isNotNull())
    train, test = feats.randomSplit([0.8, 0.2], seed=7)
    model, labels = models.fit_alert_classifier(train)
    pred = models.alert_type_predictions(model, labels, test)
    acc = pred.agg(F.avg((F.col("predicted_alert_type") == F.col("alert_type")).cast("double"))).first()[0]
    majority = test.groupBy("alert_type").count().agg(F.max("count")).first()[0] / test.count()
    assert acc > majority
    out = jobs.alert_type_classifier(spark, sf001)
    missing = events.where(F.coalesce("alert_flag", F.lit(False)) & F.col("alert_type").isNull()).count()
    assert out.count() == missing > 0
    assert out.where(F.col("predicted_alert_type").isNull()).count() == 0


def test_clusters_assign_nearest_centre(spark, events):
    features = models.device_features(events)
    model = models.fit_device_clusters(features, k=4)
    centers = np.array(model.stages[-1].clusterCenters())
    rows = model.transform(features).select("cluster", "features").collect()
    for r in rows:
        d = ((centers - r.features.toArray()) ** 2).sum(axis=1)
        assert int(np.argmin(d)) == r.cluster
    assert len(rows) == events.where(F.col("device_id").isNotNull()).select("device_id").distinct().count()


def test_battery_forecast_matches_numpy(spark, events):
    out = {r.device_id: r for r in models.battery_depletion_forecast(events).collect()}
    pdf = events.where("device_id is not null and not battery_pct_is_null and battery_pct between 0 and 100 and event_ts >= '2000-01-01'").select(
        "device_id", "event_ts", "battery_pct").toPandas()
    checked = 0
    for dev, g in pdf.groupby("device_id"):
        x = (g["event_ts"].astype("int64") / 1e9 / 86400.0).to_numpy()
        if x.min() == x.max():
            assert dev not in out
            continue
        slope, intercept = np.polyfit(x, g["battery_pct"].to_numpy(), 1)
        r = out[dev]
        assert math.isclose(r.slope_pct_per_day, slope, rel_tol=1e-6, abs_tol=1e-9)
        now = intercept + slope * x.max()
        assert math.isclose(r.battery_now, now, rel_tol=1e-6, abs_tol=1e-6)
        if slope < 0:
            assert math.isclose(r.days_to_replacement, max(0.0, (20.0 - now) / slope), rel_tol=1e-5, abs_tol=1e-6)
        else:
            assert r.days_to_replacement is None
        checked += 1
    assert checked > 10


def test_battery_forecast_survives_reset_clocks_and_predicts_later_levels(spark):
    # Made-up readings: a battery that loses 2 percent a day, with one reading
    # from a reset clock and one from a faulty gauge.
    start = dt.datetime(2025, 3, 1)
    rows = [("d", start + dt.timedelta(days=i), 90.0 - 2 * i, False) for i in range(10)]
    rows += [("d", dt.datetime(1970, 1, 1), 50.0, False), ("d", start, 255.0, False)]
    rows += [("flat", start + dt.timedelta(days=i), 80.0 - 1e-7 * i, False) for i in range(3)]
    table = spark.createDataFrame(rows, "device_id string, event_ts timestamp_ntz, battery_pct double, battery_pct_is_null boolean")
    out = {r.device_id: r for r in models.battery_depletion_forecast(table).collect()}
    assert math.isclose(out["d"].slope_pct_per_day, -2, rel_tol=1e-6)
    later = start + dt.timedelta(days=35)
    assert abs(out["d"].replacement_due - later) < dt.timedelta(minutes=1)
    assert out["flat"].replacement_due is None


def test_anomaly_scores_match_pandas(spark, sf0001):
    events = jobs.silver_sensor_events(spark, sf0001)
    out = models.reading_anomaly_scores(events).toPandas()
    pdf = events.toPandas()
    assert len(out) == len(pdf)
    grp = pdf[pdf.device_id.notna()].groupby("device_id")["temperature_c"]
    mean, sd = grp.transform("mean"), grp.transform(lambda v: v.std(ddof=0))
    z = ((pdf.loc[mean.index, "temperature_c"] - mean) / sd).where(sd > 0)
    want = collections.Counter(
        (e, round(v, 6)) for e, v in zip(pdf.loc[z.index, "event_id"], z) if not math.isnan(v))
    got = collections.Counter(
        (e, round(v, 6)) for e, v in zip(out.event_id, out.temperature_c_z_device)
        if v is not None and not math.isnan(v))
    assert got == want
    zs = [c for c in out.columns if "_z_" in c]
    top = out[zs].abs().max(axis=1, skipna=True)
    ok = top.notna()
    assert np.allclose(out.loc[ok, "anomaly_score"], top[ok])


def test_models_without_events_or_known_types(spark, sf0001):
    s = jobs.silver_tables(spark, sf0001)
    assert models.device_behaviour_clusters(s.events.limit(0), s.devices).count() == 0
    untyped = s.events.withColumn("alert_type", F.lit(None).cast("string"))
    rows = models.alert_type_classifier(untyped, s.devices).collect()
    assert len(rows) == s.events.where("alert_flag").count() and {r.predicted_alert_type for r in rows} == {None}
