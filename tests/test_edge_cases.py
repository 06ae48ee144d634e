"""Hand-worked cases for the cleaning rules and the anomaly rating.

Rows are made up for the tests; expected values are worked out by hand."""

import datetime as dt

import pytest

from sitepulse.plans import dashboard, gold, rollup, silver
from sitepulse.schemas import RAW_DEVICES, RAW_SENSOR_EVENTS, RAW_SITE_MASTER

AT = "2025-01-01T00:00:00"


def _events(spark, rows):
    recv = dt.datetime(2024, 1, 10)
    full = [r + (recv, "f.csv") for r in rows]
    return spark.createDataFrame(full, RAW_SENSOR_EVENTS)


@pytest.fixture(scope="module")
def cleaned(spark):
    devices_raw = spark.createDataFrame([
        ("D1", "A", "camera", "2023-01-01", "v1", "active", 1),
        ("D2", "A", "camera", "2023-01-01", "v1", " Maintenance", 2),
        ("D3", "B", "camera", "2023-01-01", "v1", "retired", 3),
    ], RAW_DEVICES)
    devices = silver.silver_devices(devices_raw, AT)
    rows = [
        ("e1", "2024-01-08 10:00:00", "D1", "A", 20.0, 10.0, -120.0, False, None),
        ("e1", "2024-01-08 10:00:00", "D1", "A", 20.0, 10.0, -120.0, False, None),
        ("e1", "2024-01-08 10:00:00", "D1", "A", 21.0, 20.0, -20.0, False, None),
        ("e2", "2024-01-08 10:59:59", "D2", "A", 150.0, None, 0.0, True, " TEMP_HIGH "),
        ("e3", "junk", "D1", "A", 20.0, 99.0, -50.0, False, None),
        ("e4", "2024-01-08 11:00:00", "D3", "B", -80.0, 90.0, None, True, "bogus"),
        ("e5", "2024-01-08 11:30:00", "D9", "C", None, None, -19.9, False, "offline"),
        ("e6", "2024-01-09 00:00:00", "D1", None, 25.0, None, -60.0, False, None),
        ("e7", "2024-01-09 00:00:01", "D1", None, 25.0, 80.0, -60.0, False, None),
    ]
    raw = _events(spark, rows)
    events = silver.silver_events(raw, devices, AT)
    return raw, devices, events


def _by_id(events):
    return {(r["event_id"], r["temperature_c"]): r for r in events.collect()}


def test_event_cleaning_rows(cleaned):
    _, _, events = cleaned
    rows = _by_id(events)
    assert len(rows) == 7
    e1a, e1b = rows[("e1", 20.0)], rows[("e1", 21.0)]
    assert e1a["signal_strength"] == -120.0 and not e1a["signal_strength_is_invalid"]
    assert e1b["signal_strength"] == -20.0 and not e1b["signal_strength_is_invalid"]
    e2 = rows[("e2", 100.0)]
    assert e2["battery_pct"] == 15.0 and e2["battery_pct_is_null"]
    assert e2["signal_strength"] is None and e2["signal_strength_is_invalid"]
    assert e2["alert_type"] == "temp_high" and e2["device_is_inactive"]
    e4 = rows[("e4", -50.0)]
    assert e4["alert_type"] is None and e4["alert_flag"] and e4["device_is_inactive"]
    assert e4["signal_strength_is_invalid"]
    e5 = rows[("e5", None)]
    # Median of the site-filled column: 10, 15, 20, 80, 90 -> 20.
    assert e5["battery_pct"] == 20.0 and not e5["device_is_inactive"]
    assert e5["signal_strength"] is None and e5["signal_strength_is_invalid"]
    assert rows[("e6", 25.0)]["battery_pct"] == 20.0
    assert rows[("e7", 25.0)]["battery_pct"] == 80.0
    assert rows[("e6", 25.0)]["event_date"] == "2024-01-09" and rows[("e6", 25.0)]["event_hour"] == 0


def test_audit_counts(spark, cleaned):
    raw, _, events = cleaned
    sites = spark.createDataFrame([], RAW_SITE_MASTER)
    dev = spark.createDataFrame([], RAW_DEVICES)
    audit = {r["table_name"]: r for r in silver.silver_audit(sites, dev, raw).collect()}
    assert audit["sensor_events"]["rows_out"] == events.count()
    ev = audit["sensor_events"]
    assert (ev["rows_in"], ev["duplicates_removed"], ev["bad_timestamps"], ev["imputed_batteries"],
            ev["invalid_signals"], ev["rows_out"]) == (9, 1, 1, 3, 3, 7)


def test_hourly_and_daily(spark, cleaned):
    _, _, events = cleaned
    sites = silver.silver_sites(spark.createDataFrame([("A", "Alpha", "x", "y", "office", 1)], RAW_SITE_MASTER), AT)
    hourly = {(r["hour"], r["site_id"]): r for r in gold.site_hourly_health(events, sites).collect()}
    a10 = hourly[(dt.datetime(2024, 1, 8, 10), "A")]
    assert (a10["event_count"], a10["alert_count"]) == (3, 1)
    assert (a10["avg_temperature_c"], a10["avg_battery_pct"], a10["avg_signal_strength_dbm"]) == (47.0, 15.0, -70.0)
    daily = {r["site_id"]: r for r in gold.site_daily_kpis(events, sites).collect()}
    c = daily["C"]
    assert c["total_alerts"] == 0 and c["critical_alerts"] == 1
    assert c["avg_signal_strength_dbm"] is None and c["avg_temperature_c"] is None
    cards = dashboard.kpi_cards(rollup.event_sums(events)).collect()[0]
    assert tuple(cards) == (7, 2, 28.6, 4)
    by_site = {r["site_id"]: r["avg_battery_pct"] for r in dashboard.battery_by_site(rollup.event_sums(events), sites).collect()}
    assert by_site == {"A": 15.0, "B": 90.0, "C": 20.0}


def test_anomaly_levels(spark):
    rows = []
    plan = {
        "H": ([2, 2, 5], [1, 1, 4]),
        "M": ([2, 2, 5], [0, 0, 0]),
        "T": ([7, 10, 13], [1, 2, 3]),
        "Z": ([0, 0, 0], [0, 0, 0]),
        "G": ([4, None, 8], [0, None, 0]),
        "S": ([3, 3, None], [0, 0, None]),
        None: ([1, 1, 9], [0, 0, 9]),
    }
    for site, (alerts, crit) in plan.items():
        for day, (a, c) in enumerate(zip(alerts, crit)):
            if a is None:
                continue
            rows.append((dt.date(2024, 1, 8 + day), site, site, None, None, 10, 1, a, c, None, None, 50.0))
    daily = spark.createDataFrame(rows, "date date, site_id string, site_name string, region string, "
                                  "site_category string, total_events bigint, unique_devices_reporting bigint, "
                                  "total_alerts bigint, critical_alerts bigint, avg_signal_strength_dbm double, "
                                  "avg_temperature_c double, avg_battery_pct double")
    out = {r["site_id"]: r for r in gold.abnormal_activity_24h(daily).collect()}
    assert set(out) == {"H", "M", "T", "Z", "G", None}
    assert (out["H"]["anomaly_level"], out["H"]["alert_spike_pct"]) == ("HIGH", 66.7)
    assert (out["M"]["anomaly_level"], out["M"]["alert_spike_pct"]) == ("MEDIUM", 66.7)
    assert (out["T"]["anomaly_level"], out["T"]["alert_spike_pct"]) == ("NORMAL", 30.0)
    assert (out["Z"]["anomaly_level"], out["Z"]["alert_spike_pct"]) == ("NORMAL", 0.0)
    assert (out["G"]["anomaly_level"], out["G"]["alert_spike_pct"], out["G"]["avg_daily_alerts_7d"]) == (
        "MEDIUM", 33.3, 6.0)
    assert (out[None]["anomaly_level"], out[None]["alert_spike_pct"], out[None]["avg_daily_alerts_7d"]) == (
        "NORMAL", 0.0, None)


def test_dimensions(spark):
    sites = spark.createDataFrame([
        ("A", "First", "\tnavi-mumbai ", " west", " Office", 1),
        ("A", "Second", "x", "y", "retail", 2),
        (" A", "Spaced", "o'neil", "EAST", "depot", 3),
        ("B", None, None, None, None, 4),
    ], RAW_SITE_MASTER)
    out = {r["site_id"]: r for r in silver.silver_sites(sites, AT).collect()}
    assert out["A"]["site_name"] == "First" and out["A"]["city"] == "Navi-Mumbai"
    assert out["A"]["region"] == "West" and out["A"]["site_category"] == "office"
    assert out[" A"]["city"] == "O'Neil" and out[" A"]["site_category"] == "unknown"
    assert out["B"]["site_category"] == "unknown" and out["B"]["city"] is None
    devices = spark.createDataFrame([
        ("D", "A", "Camera ", "2022-13-01", " v1 ", "active", 1),
        ("D", "A", "drone", "2022-03-01 10:00:00", "v2", "Inactive", 2),
        ("E", "A", None, "01/03/2022", None, None, 3),
    ], RAW_DEVICES)
    dev = {r["device_id"]: r for r in silver.silver_devices(devices, AT).collect()}
    assert (dev["D"]["status"], dev["D"]["device_type"], dev["D"]["install_date"]) == ("inactive", "unknown", "2022-03-01")
    assert (dev["E"]["status"], dev["E"]["device_type"], dev["E"]["install_date"]) == ("unknown", "unknown", None)


def test_rounding_ties(spark):
    df = spark.createDataFrame([("a", 0.12), ("a", 0.13), ("b", -0.12), ("b", -0.13)], "k string, v double")
    from sitepulse.functions import mean_half_even, mean_half_up
    got = {r["k"]: (r["u"], r["e"]) for r in df.groupBy("k").agg(
        mean_half_up("v").alias("u"), mean_half_even("v", 2).alias("e")).collect()}
    assert got == {"a": (0.13, 0.12), "b": (-0.13, -0.12)}
    df2 = spark.createDataFrame([(52.0,), (52.5,)], "v double")
    assert df2.agg(mean_half_even("v")).collect()[0][0] == 52.2


def test_top_device_label_for_unlisted(spark):
    sums = spark.createDataFrame([("D9", 1), ("D9", 1), ("D1", 1), ("D2", 0)], "device_id string, alerts long")
    devices = spark.createDataFrame([("D1", "camera", "A")], "device_id string, device_type string, site_id string")
    out = dashboard.top_alert_devices(sums, devices).collect()
    assert [r["label"] for r in out] == ["D9 (?)", "D1 (camera)"]
    assert [r["rank"] for r in out] == [1, 2]


def test_top_sites_trend_zero_fill(spark):
    trend = spark.createDataFrame([
        (dt.date(2024, 1, 1), "A", 5, "Alpha"),
        (dt.date(2024, 1, 2), "B", 3, "Beta"),
    ], "event_date date, site_id string, event_count bigint, site_name string")
    top = dashboard.top_sites(trend)
    out = {(r["site_name"], r["event_date"]): r["event_count"] for r in dashboard.top_sites_trend(trend, top).collect()}
    assert out == {("Alpha", dt.date(2024, 1, 1)): 5, ("Alpha", dt.date(2024, 1, 2)): 0,
                   ("Beta", dt.date(2024, 1, 1)): 0, ("Beta", dt.date(2024, 1, 2)): 3}
