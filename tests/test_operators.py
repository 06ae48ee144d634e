"""Sampling, perturbation and approximate operators against brute force."""

import collections
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sitepulse import jobs
from sitepulse.operators import approx, clean, joins, perturb
from sitepulse.plans import quality, silver
from sitepulse.schemas import READING_COLUMNS
from sitepulse.sources import read_raw_tables


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return read_raw_tables(spark, sf001).events


def _key(r):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)


def _rows(df):
    return collections.Counter(_key(r) for r in df.collect())


def test_sample_is_sub_multiset_and_stable(spark, raw):
    a = perturb.sample_n(raw, 200, 42)
    b = perturb.sample_n(raw.repartition(7), 200, 42)
    ra, rb = _rows(a), _rows(b)
    assert sum(ra.values()) == 200 and ra == rb
    full = _rows(raw)
    assert all(full[k] >= v for k, v in ra.items())
    assert _rows(perturb.sample_n(raw, 200, 7)) != ra


def test_sample_more_than_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    assert sorted(r.x for r in perturb.sample_n(df, 10).collect()) == [1, 1, 2]


def test_inject_duplicates_round_trip(spark, raw):
    out = perturb.inject_duplicates(raw, 200, 42)
    extra = _rows(out) - _rows(raw)
    assert sum(extra.values()) == 200
    assert extra == _rows(perturb.sample_n(raw, 200, 42))


def test_shuffle_key_depends_on_content_only(spark, raw):
    a = {_key(r[:-1]): r[-1] for r in perturb.shuffle_rows(raw, 42).collect()}
    b = {_key(r[:-1]): r[-1] for r in perturb.shuffle_rows(raw.repartition(5), 42).collect()}
    assert a == b
    df = spark.createDataFrame([("x", 1), ("x", 1), ("y", 2)], "a string, b int")
    keys = [r.shuffle_key for r in perturb.shuffle_rows(df).orderBy("a").collect()]
    assert keys[0] == keys[1] != keys[2]


def test_defect_rates(raw):
    sentinel = F.coalesce(F.col("signal_strength").isin(999.0, -999.0, 0.0), F.lit(False))
    levelled = F.col("battery_pct").isNotNull() & ~F.isnan("battery_pct")
    rows = raw.distinct()
    before = rows.agg(F.count_if(levelled).alias("b"), F.count_if(~sentinel).alias("s"), F.count(F.lit(1)).alias("n")).first()
    after = perturb.inject_defects(rows, 42).agg(F.count_if(levelled).alias("b"), F.count_if(~sentinel).alias("s"), F.count(F.lit(1)).alias("n")).first()
    assert after.n == before.n
    assert abs(1 - after.b / before.b - 0.08) < 0.005
    assert abs(1 - after.s / before.s - 0.05) < 0.005


def test_defects_of_a_row_depend_on_it_alone(raw):
    some = F.col("device_id") < "DEV_00000100"
    alone = perturb.inject_defects(raw.where(some), 42).collect()
    among = perturb.inject_defects(raw, 42).where(some).collect()
    assert sorted(map(str, alone)) == sorted(map(str, among))
    assert perturb.inject_defects(raw.withColumn("battery_pct", F.lit(None).cast("double")), 42).count() == raw.count()


def test_null_flags_are_no_alerts(spark):
    # Made-up readings with every flag, typed and untyped.
    rows = [(flag, kind) for flag in (True, False, None) for kind in ("offline", None)]
    events = spark.createDataFrame(rows, "alert_flag boolean, alert_type string")
    assert {tuple(r) for r in clean.filter_alerts(events).collect()} == {(True, "offline"), (True, None)}
    assert {r.alert_flag for r in clean.filter_alerts(events, by="type").collect()} == {True, False, None}


def test_rows_of_a_hot_device_are_dealt_over_many_tasks(spark):
    events = spark.range(20_000).select(F.when(F.col("id") % 3 > 0, "hot").otherwise(F.col("id").cast("string")).alias("device_id"), "id")
    devices = spark.createDataFrame([("hot", None), ("hot", "inactive"), ("3", "active"), ("6", "retired")], "device_id string, status string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        out = joins.flag_inactive_devices(events, devices)
        sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
        flagged = {r.device_id: r["count"] for r in out.where("device_is_inactive").groupBy("device_id").count().collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert max(sizes) < 4_000 and sum(sizes) == 20_000
    assert flagged == {"hot": events.where("device_id = 'hot'").count(), "6": 1}


def test_few_inactive_devices_are_looked_up_without_shuffling_events(spark):
    events = spark.range(1_000).select((F.col("id") % 5).cast("string").alias("device_id"), "id").unionByName(
        spark.createDataFrame([(None, -1)], "device_id string, id long"))
    devices = spark.createDataFrame([("0", "active"), ("1", None), ("1", "retired"), (None, "retired")], "device_id string, status string")
    assert joins.few_non_active(devices, 2) and not joins.few_non_active(devices, 1)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # As with a register too large for Spark to broadcast by itself.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        few, many = (joins.flag_inactive_devices(events, devices, few=f) for f in (True, False))
        assert sorted(map(str, few.collect())) == sorted(map(str, many.collect()))
        assert "SortMergeJoin" not in few._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert few.where("device_is_inactive").count() == 200


def test_replicate_chunks(spark):
    df = spark.createDataFrame([("a", 5), ("b", 0), ("c", 1)], "k string, n long")
    out = quality.replicate(df, "n", chunk=2)
    assert sorted(r.k for r in out.collect()) == ["a"] * 5 + ["c"]


def test_event_rejects_add_up(spark, sf001):
    raw = read_raw_tables(spark, sf001).events
    rejects = quality.event_rejects(raw)
    assert rejects.count() + jobs.silver_sensor_events(spark, sf001).count() == raw.count()


def test_heavy_hitters_bounds(spark, sf001):
    events = jobs.silver_sensor_events(spark, sf001)
    alerts = events.where(F.coalesce("alert_flag", F.lit(False)) & F.col("device_id").isNotNull())
    exact = {r.device_id: r["count"] for r in alerts.groupBy("device_id").count().collect()}
    total = sum(exact.values())
    got = {r.device_id: r.approx_count for r in approx.heavy_hitters(alerts, "device_id", k=50).collect()}
    assert len(got) <= 20
    for dev, n in exact.items():
        if n > total / 20:
            assert dev in got
    for dev, n in got.items():
        assert abs(n - exact[dev]) <= total / 51


def test_quantiles_close_to_nearest_rank(spark, sf001):
    out = {r.site_id: r for r in jobs.reading_quantiles_by_site(spark, sf001).collect()}
    pdf = jobs.silver_sensor_events(spark, sf001).select("site_id", "temperature_c").toPandas()
    for site, grp in pdf.groupby("site_id", dropna=False):
        vals = sorted(v for v in grp["temperature_c"] if not pd.isna(v))
        key = None if (isinstance(site, float) and math.isnan(site)) else site
        for p, col in ((0.05, "temp_p05"), (0.5, "temp_p50"), (0.95, "temp_p95")):
            exact = vals[max(math.ceil(p * len(vals)) - 1, 0)]
            assert abs(out[key][col] - exact) <= 0.02 * abs(exact) + 1e-9


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {(r.date, r.site_id): r.unique_devices_reporting for r in jobs.site_daily_kpis(spark, sf001).collect()}
    approxd = {(r.date, r.site_id): r.approx_unique_devices for r in jobs.approx_unique_devices_daily(spark, sf001).collect()}
    assert exact.keys() == approxd.keys()
    for k, v in exact.items():
        assert abs(approxd[k] - v) <= 0.05 * v + 1e-9


def test_approx_impute_rank_bound(spark, sf001):
    exact = jobs.silver_sensor_events(spark, sf001).drop("_silver_loaded_at")
    appr = jobs.approx_battery_impute(spark, sf001).drop("_silver_loaded_at")
    assert exact.count() == appr.count()
    measured_e = exact.where(~F.col("battery_pct_is_null")).drop("battery_pct")
    measured_a = appr.where(~F.col("battery_pct_is_null")).drop("battery_pct")
    assert measured_e.exceptAll(measured_a).count() == 0
    assert exact.where(~F.col("battery_pct_is_null")).exceptAll(appr.where(~F.col("battery_pct_is_null"))).count() == 0
    # Site fill: rank of the approximate median among the site's values is
    # within 1% of the count from the exact median's rank.
    e_fill = {r.site_id: r.battery_pct for r in exact.where("battery_pct_is_null and site_id is not null")
              .groupBy("site_id").agg(F.first("battery_pct").alias("battery_pct")).collect()}
    a_fill = {r.site_id: r.battery_pct for r in appr.where("battery_pct_is_null and site_id is not null")
              .groupBy("site_id").agg(F.first("battery_pct").alias("battery_pct")).collect()}
    vals = (exact.where("not battery_pct_is_null and site_id is not null").select("site_id", "battery_pct")
            .toPandas().groupby("site_id")["battery_pct"].apply(sorted).to_dict())
    for site, v in a_fill.items():
        xs = vals.get(site)
        if not xs:
            continue
        rank_a = sum(1 for x in xs if x <= v)
        rank_e = sum(1 for x in xs if x <= e_fill[site])
        assert abs(rank_a - rank_e) <= 0.01 * len(xs) + 1


def test_unfilled_events_keep_received_battery(spark, sf001):
    raw = read_raw_tables(spark, sf001)
    devices = silver.silver_devices(raw.devices)
    unfilled = silver.silver_events_unfilled(raw.events, devices)
    assert unfilled.where("battery_pct_is_null and battery_pct is not null").count() == 0
    assert unfilled.count() == jobs.silver_sensor_events(spark, sf001).count()


def test_view_preview_and_top_k(spark):
    from sitepulse.operators import topk
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "k string, v long")
    top = [(r["rank"], r.k) for r in topk.top_k(df, "v", "k", 3).collect()]
    assert top == [(1, "c"), (2, "a"), (3, "b")]
    every = topk.view_preview(df, [F.col("v").asc(), F.col("k").asc()], None).collect()
    assert [r.position for r in every] == [1, 2, 3, 4] and every[0].k == "d"


def test_session_settings():
    from sitepulse import session

    class Builder:
        def __init__(self):
            self.conf = {}

        def config(self, k, v):
            self.conf[k] = v
            return self

    b = session.apply(Builder())
    assert b.conf["spark.sql.adaptive.enabled"] == "true"
    assert b.conf["spark.sql.session.timeZone"] == "UTC"


def test_medians_equal_numpy_for_groups_of_every_kind(spark):
    # Made-up groups: a million different values, two far apart, negatives, tiny values, repeats, nulls only.
    rand = np.random.default_rng(4)
    groups = {
        "many": rand.normal(50, 20, 1_000_000), "apart": np.array([-1e200, 1e-300]), "negative": -rand.random(1001),
        "tiny": rand.random(500) * 1e-9, "repeats": rand.integers(0, 3, 10_000).astype(float), "one": np.array([7.5]),
    }
    rows = spark.createDataFrame(pd.concat([pd.DataFrame({"site": k, "v": v}) for k, v in groups.items()]))
    rows = rows.unionByName(spark.createDataFrame([("none", None)], "site string, v double"))
    hist = rows.groupBy("site", "v").agg(F.count(F.lit(1)).alias("n"))
    got = {r.site: r._median for r in clean.group_medians(hist, "site", "v", "n").collect()}
    assert got == {"none": None, **{k: pytest.approx(np.median(v), rel=1e-15) for k, v in groups.items()}}


def test_both_ways_to_the_median_fill_alike(raw):
    some = raw.select("event_id", "site_id", "battery_pct").transform(clean.nan_as_null, ["battery_pct"])
    filled = [_rows(clean.impute_group_median(some, "battery_pct", "site_id", "was_null", few)) for few in (True, False)]
    assert filled[0] == filled[1]
