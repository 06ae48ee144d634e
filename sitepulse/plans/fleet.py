"""Fleet analytics: per-device activity, silence, drain and outages.

All per-device work is an aggregate with a partial phase, so a device that
sends a third of all rows is reduced map-side.  The only windows run over
per-device summaries whose length is bounded by the time span (days or hours
reported), never over raw rows of a device.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from sitepulse import rules
from sitepulse.functions import ratio_half_up
from sitepulse.plans.gold import GOLD_TABLES_SQL, sql_ratio


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 of a timestamp_ntz, zone-free."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def _alert() -> Column:
    return F.coalesce(F.col("alert_flag"), F.lit(False))


def _critical() -> Column:
    return F.col("alert_type").isin(list(rules.CRITICAL_ALERT_TYPES))


def device_last_seen(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Per reporting device: first and last reading, events, days reporting,
    whether it is registered and its registered status."""
    agg = events.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("total_events"),
        F.countDistinct("event_date").alias("days_reporting"),
    )
    reg = devices.select("device_id", F.col("status").alias("device_status"), F.lit(True).alias("_listed"))
    out = agg.join(reg, "device_id", "left")
    return out.select(
        "device_id", "first_seen", "last_seen", "total_events", "days_reporting",
        F.coalesce(F.col("_listed"), F.lit(False)).alias("listed"), "device_status",
    )


def silent_devices(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Registered active devices with no reading on the latest event date,
    with the time they were last heard (null if never).

    One aggregate gives each device's last reading and last date; the latest
    date overall is the greatest of those, so the events are aggregated once
    and a device was heard on the latest date exactly when its last date is
    that date."""
    # The null device keeps its own group (it still counts for the latest
    # date) and the join is null-safe, so no filter on device_id is pushed
    # below the aggregate into the event cleaning.
    last = events.groupBy("device_id").agg(
        F.max("event_ts").alias("last_seen"), F.max("event_date").alias("_last_date"))
    latest = last.agg(F.max("_last_date")).scalar()
    active = devices.where(F.col("status") == "active").select("device_id", "site_id")
    out = active.join(last, active["device_id"].eqNullSafe(last["device_id"]), "left")
    silent = F.col("_last_date").isNull() | (F.col("_last_date") < latest) | latest.isNull()
    return out.where(silent).select(active["device_id"], "site_id", "last_seen")


def inactive_device_activity(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Devices registered as not active that still send readings."""
    agg = events.where(F.col("device_is_inactive")).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(_alert()).alias("total_alerts"),
        F.max("event_ts").alias("last_seen"),
    )
    out = agg.join(devices.select("device_id", F.col("status").alias("device_status")), "device_id", "left")
    return out.select("device_id", "device_status", "total_events", "total_alerts", "last_seen")


def device_anomalies_24h(events: DataFrame) -> DataFrame:
    """Rate each device reporting on the latest date against its own mean
    daily alerts over its reported days (that date included).

    Per device, one aggregate over its daily rows gives the sums, the last
    reported date and that date's counts; the latest date of all events is
    the greatest event date, and devices whose last date equals it are the
    ones reporting then.  No filter reaches below the daily aggregate."""
    daily = events.groupBy("device_id", F.to_date("event_ts").alias("date")).agg(
        F.count_if(_alert()).alias("alerts"),
        F.count_if(_critical()).alias("critical"),
    )
    base = daily.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("_days"), F.sum("alerts").alias("_al"), F.sum("critical").alias("_cr"),
        F.max("date").alias("_last_date"),
        F.max_by("alerts", "date").alias("alerts"), F.max_by("critical", "date").alias("critical"),
        # Marks the null-device group through an aggregate output, which the
        # optimizer does not push below the aggregate (a filter on
        # device_id itself would fork the event cleaning).
        F.max(F.col("device_id").isNotNull()).alias("_keyed"),
    )
    latest = base.agg(F.max("_last_date")).scalar()
    recent = base.where(F.col("_keyed") & (F.col("_last_date") == latest))
    days, al, cr = F.col("_days"), F.col("_al"), F.col("_cr")
    alerts, crit = F.col("alerts"), F.col("critical")
    hp, hq = rules.HIGH_RATIO
    mp, mq = rules.MEDIUM_RATIO
    level = (
        F.when(F.lit(hq) * crit * days > F.lit(hp) * cr, F.lit("HIGH"))
        .when(F.lit(mq) * alerts * days > F.lit(mp) * al, F.lit("MEDIUM"))
        .otherwise(F.lit("NORMAL"))
    )
    spike = F.when(al > 0, ratio_half_up((alerts * days - al) * F.lit(100), al, 1)).otherwise(F.lit(0.0))
    return recent.select(
        "device_id",
        alerts.alias("alerts_last_24h"),
        crit.alias("critical_last_24h"),
        ratio_half_up(al, days, 1).alias("avg_daily_alerts"),
        spike.alias("alert_spike_pct"),
        level.alias("anomaly_level"),
    )


def device_battery_trend(events: DataFrame) -> DataFrame:
    """Per device, the least-squares slope of measured battery (imputed
    values excluded) against time in days; negative means draining.

    ``regr_slope`` is an aggregate with mergeable, numerically stable
    partial state (co-moments), so it runs map-side like a sum."""
    measured = events.where(F.col("device_id").isNotNull() & ~F.col("battery_pct_is_null"))
    days = epoch_micros("event_ts") / F.lit(86_400_000_000.0)
    agg = measured.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("event_ts").alias("first_battery_ts"),
        F.max("event_ts").alias("last_battery_ts"),
        F.regr_slope(F.col("battery_pct"), days).alias("slope_pct_per_day"),
    )
    return agg.where(F.col("first_battery_ts") < F.col("last_battery_ts"))


def device_reporting_gaps(events: DataFrame, min_gap_seconds: int = 3600) -> DataFrame:
    """Silences longer than ``min_gap_seconds`` between two consecutive
    distinct readings of a device.

    Two readings in the same clock hour are less than an hour apart, so for
    gaps of an hour or more only the step from the last reading of one
    reported hour to the first reading of the next reported hour can qualify.
    The job therefore reduces each device to (hour, first, last) with a
    partial aggregate and runs ``lead`` over those hour rows only.  A gap
    threshold below one hour would need finer buckets: the bucket width is
    the threshold, rounded down to whole seconds.
    """
    width = max(int(min_gap_seconds), 1) * 1_000_000
    t = epoch_micros("event_ts")
    buckets = (
        events.where(F.col("device_id").isNotNull())
        .groupBy("device_id", F.floor(t / F.lit(width)).alias("_bucket"))
        .agg(F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last"))
    )
    w = Window.partitionBy("device_id").orderBy("_bucket")
    steps = buckets.select(
        "device_id",
        F.col("_last").alias("gap_start"),
        F.lead("_first").over(w).alias("gap_end"),
    )
    gaps = steps.where(F.col("gap_end").isNotNull()).withColumn(
        "gap_seconds", (F.timestamp_diff("MICROSECOND", F.col("gap_start"), F.col("gap_end")) / 1_000_000).cast("long")
    )
    return gaps.where(
        F.timestamp_diff("MICROSECOND", F.col("gap_start"), F.col("gap_end")) > F.lit(min_gap_seconds * 1_000_000)
    ).select("device_id", "gap_start", "gap_end", "gap_seconds")


def firmware_alert_rates(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Alert rate per (device type, firmware release); unlisted devices form
    a null group.  Events are reduced per device before the register join."""
    per_device = events.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("_ev"), F.count_if(_alert()).alias("_al")
    )
    typed = per_device.join(devices.select("device_id", "device_type", "firmware_version"), "device_id", "left")
    agg = typed.groupBy("device_type", "firmware_version").agg(
        F.count("device_id").alias("devices"),
        F.sum("_ev").alias("total_events"),
        F.sum("_al").alias("total_alerts"),
    )
    return agg.withColumn("alert_rate_pct", F.col("total_alerts") / F.col("total_events") * F.lit(100.0))


def device_install_age_report(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Devices, readings and alert rate per (install year, firmware release),
    to see whether older installs fail more.  Devices that never reported count
    too; the rate of a group without readings is null."""
    per_device = events.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("_ev"), F.count_if(_alert()).alias("_al")
    )
    agg = (
        devices.join(per_device, "device_id", "left")
        .groupBy(F.year(F.col("install_date").try_cast("date")).alias("install_year"), "firmware_version")
        .agg(
            F.count(F.lit(1)).alias("devices"),
            F.coalesce(F.sum("_ev"), F.lit(0)).alias("total_events"),
            F.coalesce(F.sum("_al"), F.lit(0)).alias("total_alerts"),
        )
    )
    rate = F.when(F.col("total_events") > 0, F.col("total_alerts") / F.col("total_events") * F.lit(100.0))
    return agg.withColumn("alert_rate_pct", rate)


def alert_incidents(events: DataFrame, max_gap_seconds: int = 3600) -> DataFrame:
    """Flagged readings of a device merged into incidents: a reading belongs to
    the incident before it if at most ``max_gap_seconds`` lie between them.

    Readings within one stretch of that length always belong together, so a
    device is first reduced to one row per stretch; the windows run over those."""
    width = int(max_gap_seconds) * 1_000_000
    stretches = (
        events.where(F.col("device_id").isNotNull() & _alert())
        .groupBy("device_id", F.floor(epoch_micros("event_ts") / F.lit(width)).alias("_stretch"))
        .agg(
            F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last"),
            F.count(F.lit(1)).alias("_al"), F.count_if(_critical()).alias("_cr"),
        )
    )
    w = Window.partitionBy("device_id").orderBy("_stretch")
    apart = F.timestamp_diff("MICROSECOND", F.lag("_last").over(w), F.col("_first"))
    numbered = stretches.withColumn("_new", F.coalesce((apart > width).cast("int"), F.lit(1))).withColumn(
        "_incident", F.sum("_new").over(w)
    )
    return numbered.groupBy("device_id", "_incident").agg(
        F.min("_first").alias("incident_start"), F.max("_last").alias("incident_end"),
        F.sum("_al").alias("alert_count"), F.sum("_cr").alias("critical_alerts"),
    ).drop("_incident")


def hourly_alert_profile(events: DataFrame) -> DataFrame:
    """Events, alerts, critical alerts and alert rate per hour of day."""
    agg = events.groupBy("event_hour").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(_alert()).alias("total_alerts"),
        F.count_if(_critical()).alias("critical_alerts"),
    )
    return agg.withColumn("alert_rate_pct", F.col("total_alerts") / F.col("total_events") * F.lit(100.0))


# -- reference SQL ------------------------------------------------------------

_A = "coalesce(alert_flag, false)"
_C = "alert_type IN ('temp_high', 'offline')"

DEVICE_LAST_SEEN_SQL = GOLD_TABLES_SQL + """
SELECT e.device_id, min(e.event_ts) AS first_seen, max(e.event_ts) AS last_seen, count(*) AS total_events,
       count(DISTINCT e.event_date) AS days_reporting,
       bool_or(d.device_id IS NOT NULL) AS listed, any_value(d.status) AS device_status
FROM silver_sensor_events e LEFT JOIN silver_devices d ON e.device_id = d.device_id
WHERE e.device_id IS NOT NULL
GROUP BY e.device_id
"""

SILENT_DEVICES_SQL = GOLD_TABLES_SQL + """
SELECT d.device_id, d.site_id, (SELECT max(event_ts) FROM silver_sensor_events e WHERE e.device_id = d.device_id)
           AS last_seen
FROM silver_devices d
WHERE d.status = 'active'
  AND d.device_id NOT IN (SELECT device_id FROM silver_sensor_events
                          WHERE event_date = (SELECT max(event_date) FROM silver_sensor_events)
                            AND device_id IS NOT NULL)
"""

INACTIVE_DEVICE_ACTIVITY_SQL = GOLD_TABLES_SQL + f"""
SELECT e.device_id, any_value(d.status) AS device_status, count(*) AS total_events,
       count(*) FILTER (WHERE {_A}) AS total_alerts, max(e.event_ts) AS last_seen
FROM silver_sensor_events e LEFT JOIN silver_devices d ON e.device_id = d.device_id
WHERE e.device_is_inactive
GROUP BY e.device_id
"""

DEVICE_ANOMALIES_24H_SQL = GOLD_TABLES_SQL + f""",
dd AS (
    SELECT device_id, CAST(event_ts AS DATE) AS date, count(*) FILTER (WHERE {_A}) AS alerts,
           count(*) FILTER (WHERE {_C}) AS critical
    FROM silver_sensor_events WHERE device_id IS NOT NULL GROUP BY ALL
),
b AS (SELECT device_id, count(*) AS d, sum(alerts) AS al, sum(critical) AS cr FROM dd GROUP BY device_id)
SELECT r.device_id, r.alerts AS alerts_last_24h, r.critical AS critical_last_24h,
       {sql_ratio('b.al', 'b.d', 1)} AS avg_daily_alerts,
       CASE WHEN b.al > 0 THEN {sql_ratio('100 * (r.alerts * b.d - b.al)', 'b.al', 1)} ELSE 0.0 END AS alert_spike_pct,
       CASE WHEN 2 * r.critical * b.d > 3 * b.cr THEN 'HIGH'
            WHEN 10 * r.alerts * b.d > 13 * b.al THEN 'MEDIUM' ELSE 'NORMAL' END AS anomaly_level
FROM dd r JOIN b ON r.device_id = b.device_id
WHERE r.date = (SELECT max(CAST(event_ts AS DATE)) FROM silver_sensor_events)
"""

DEVICE_BATTERY_TREND_SQL = GOLD_TABLES_SQL + """
SELECT device_id, count(*) AS readings, min(event_ts) AS first_battery_ts, max(event_ts) AS last_battery_ts,
       regr_slope(battery_pct, epoch_us(event_ts) / 86400000000.0) AS slope_pct_per_day
FROM silver_sensor_events
WHERE device_id IS NOT NULL AND NOT battery_pct_is_null
GROUP BY device_id
HAVING min(event_ts) < max(event_ts)
"""

DEVICE_REPORTING_GAPS_SQL = GOLD_TABLES_SQL + """,
ts AS (SELECT DISTINCT device_id, event_ts FROM silver_sensor_events WHERE device_id IS NOT NULL),
nx AS (SELECT device_id, event_ts AS gap_start,
              lead(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts) AS gap_end FROM ts)
SELECT device_id, gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_seconds
FROM nx WHERE gap_end IS NOT NULL AND epoch(gap_end) - epoch(gap_start) > 3600
"""

FIRMWARE_ALERT_RATES_SQL = GOLD_TABLES_SQL + f"""
SELECT d.device_type, d.firmware_version, count(DISTINCT e.device_id) AS devices, count(*) AS total_events,
       count(*) FILTER (WHERE {_A}) AS total_alerts,
       count(*) FILTER (WHERE {_A}) / count(*) * 100.0 AS alert_rate_pct
FROM silver_sensor_events e LEFT JOIN silver_devices d ON e.device_id = d.device_id
GROUP BY ALL
"""

HOURLY_ALERT_PROFILE_SQL = GOLD_TABLES_SQL + f"""
SELECT event_hour, count(*) AS total_events, count(*) FILTER (WHERE {_A}) AS total_alerts,
       count(*) FILTER (WHERE {_C}) AS critical_alerts,
       count(*) FILTER (WHERE {_A}) / count(*) * 100.0 AS alert_rate_pct
FROM silver_sensor_events GROUP BY event_hour
"""

DEVICE_INSTALL_AGE_REPORT_SQL = GOLD_TABLES_SQL + f"""
, per_device AS (
    SELECT device_id, count(*) AS ev, count(*) FILTER (WHERE {_A}) AS al FROM silver_sensor_events GROUP BY device_id
)
SELECT CAST(year(CAST(d.install_date AS DATE)) AS INTEGER) AS install_year, d.firmware_version, count(*) AS devices,
       coalesce(sum(ev), 0) AS total_events, coalesce(sum(al), 0) AS total_alerts,
       CASE WHEN sum(ev) > 0 THEN sum(al) / sum(ev) * 100.0 END AS alert_rate_pct
FROM silver_devices d LEFT JOIN per_device e ON d.device_id = e.device_id
GROUP BY ALL
"""

ALERT_INCIDENTS_SQL = GOLD_TABLES_SQL + f"""
, alerts AS (
    SELECT device_id, event_ts, alert_type, lag(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts) AS before
    FROM silver_sensor_events WHERE {_A} AND device_id IS NOT NULL
), numbered AS (
    SELECT *, sum(CASE WHEN date_diff('microsecond', before, event_ts) <= 3600000000 THEN 0 ELSE 1 END)
           OVER (PARTITION BY device_id ORDER BY event_ts) AS incident
    FROM alerts
)
SELECT device_id, min(event_ts) AS incident_start, max(event_ts) AS incident_end, count(*) AS alert_count,
       count(*) FILTER (WHERE {_C}) AS critical_alerts
FROM numbered GROUP BY device_id, incident
"""
