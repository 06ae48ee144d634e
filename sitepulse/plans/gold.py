"""Gold layer: per-site and per-device summaries over the silver tables.

Every summary aggregates the events first and joins the dimension onto the
aggregate, so the event side is read once, partially aggregated map-side and
shuffled only as (key, partial sums).  Means are rounded exactly from integer
sums (see ``functions.numeric``), so results do not depend on partitioning.
A null site_id or device_id forms its own group, as in SQL GROUP BY.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from sitepulse import rules
from sitepulse.functions import mean_half_up, ratio_half_up
from sitepulse.operators import joins, topk
from sitepulse.plans.silver import SILVER_TABLES_SQL, sql_domain, sql_ts


def hour_of(ts: str = "event_ts"):
    """The time truncated to the hour, as timestamp_ntz, independent of the
    session time zone."""
    c = F.col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def _critical():
    return F.col("alert_type").isin(list(rules.CRITICAL_ALERT_TYPES))


def site_hourly_health(events: DataFrame, sites: DataFrame) -> DataFrame:
    """Per (hour, site_id): event and alert counts and 2-decimal means of
    temperature, battery and signal, with the site's attributes."""
    agg = events.groupBy(hour_of().alias("hour"), "site_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(F.coalesce(F.col("alert_flag"), F.lit(False))).alias("alert_count"),
        mean_half_up("temperature_c").alias("avg_temperature_c"),
        mean_half_up("battery_pct").alias("avg_battery_pct"),
        mean_half_up("signal_strength").alias("avg_signal_strength_dbm"),
    )
    out = joins.enrich_with_sites(agg, sites, ["site_name", "city", "region", "site_category"])
    return out.select(
        "hour", "site_id", "site_name", "city", "region", "site_category", "event_count", "alert_count",
        "avg_temperature_c", "avg_battery_pct", "avg_signal_strength_dbm",
    )


def device_alert_summary(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Per (device_id, event site_id): events, alerts, a count per alert type
    and 2-decimal mean temperature and battery, with the device's attributes.

    Per-type counts look at the cleaned type only, whatever the flag, so they
    need not add up to ``total_alerts``."""
    per_type = {
        f"{t}_alerts": F.count_if(F.col("alert_type") == t) for t in rules.ALERT_TYPES
    }
    agg = events.groupBy("device_id", "site_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.coalesce(F.col("alert_flag"), F.lit(False))).alias("total_alerts"),
        *[v.alias(k) for k, v in per_type.items()],
        mean_half_up("temperature_c").alias("avg_temperature_c"),
        mean_half_up("battery_pct").alias("avg_battery_pct"),
    )
    out = joins.enrich_with_devices(
        agg, devices, {"device_type": "device_type", "firmware_version": "firmware_version", "status": "device_status"}
    )
    return out.select(
        "device_id", "site_id", "device_type", "firmware_version", "device_status", "total_events",
        "total_alerts", "battery_low_alerts", "temp_high_alerts", "offline_alerts", "motion_detected_alerts",
        "avg_temperature_c", "avg_battery_pct",
    )


def site_daily_kpis(events: DataFrame, sites: DataFrame) -> DataFrame:
    """Per (date, site_id): events, distinct devices, alerts, critical alerts
    and 2-decimal means of valid signal, temperature and battery."""
    valid_signal = F.when(~F.col("signal_strength_is_invalid"), F.col("signal_strength"))
    agg = events.groupBy(F.to_date("event_ts").alias("date"), "site_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.countDistinct("device_id").alias("unique_devices_reporting"),
        F.count_if(F.coalesce(F.col("alert_flag"), F.lit(False))).alias("total_alerts"),
        F.count_if(_critical()).alias("critical_alerts"),
        mean_half_up(valid_signal).alias("avg_signal_strength_dbm"),
        mean_half_up("temperature_c").alias("avg_temperature_c"),
        mean_half_up("battery_pct").alias("avg_battery_pct"),
    )
    out = joins.enrich_with_sites(agg, sites, ["site_name", "region", "site_category"])
    return out.select(*DAILY_COLUMNS)


DAILY_COLUMNS = [
    "date", "site_id", "site_name", "region", "site_category", "total_events", "unique_devices_reporting",
    "total_alerts", "critical_alerts", "avg_signal_strength_dbm", "avg_temperature_c", "avg_battery_pct",
]


def site_baseline(daily: DataFrame) -> DataFrame:
    """Per site_id (null included): reported days and the unrounded mean
    daily events, alerts and critical alerts.  Days without events have no
    daily row and do not count as zeros."""
    return daily.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("total_events").alias("avg_daily_events"),
        F.avg("total_alerts").alias("avg_daily_alerts"),
        F.avg("critical_alerts").alias("avg_daily_critical"),
    )


def latest_day_kpis(daily: DataFrame) -> DataFrame:
    """The daily rows of the greatest date present."""
    return joins.latest_day(daily, "date")


def _exceeds(count, days, total, ratio) -> F.Column:
    """count > (p/q) * (total/days), exactly: q * count * days > p * total."""
    p, q = ratio
    return (F.lit(q) * count * days) > (F.lit(p) * total)


def _spike(count, days, total) -> F.Column:
    """(count - mean) / mean * 100 to 1 decimal half away from zero, where
    mean = total / days; 0 unless the mean is positive."""
    return F.when(total > 0, ratio_half_up((count * days - total) * F.lit(100), total, 1)).otherwise(F.lit(0.0))


def abnormal_activity_24h(daily: DataFrame) -> DataFrame:
    """Rate each site on the latest date against its mean over all its
    reported days (that date included): spike percent and a level.

    HIGH when critical alerts exceed 1.5x their mean, else MEDIUM when alerts
    exceed 1.3x their mean, else NORMAL; comparisons use unrounded means, done
    exactly in integers.  A null site_id gets null means, spike 0, NORMAL.

    The per-site sums are windows over the daily summary (one partition per
    site, one row per reported day), so the events behind it are aggregated
    once and no filter is pushed below that aggregate.
    """
    site = Window.partitionBy("site_id")
    keyed = F.col("site_id").isNotNull()
    with_base = daily.select(
        "*",
        F.when(keyed, F.count(F.lit(1)).over(site)).alias("_days"),
        F.when(keyed, F.sum("total_events").over(site)).alias("_ev"),
        F.when(keyed, F.sum("total_alerts").over(site)).alias("_al"),
        F.when(keyed, F.sum("critical_alerts").over(site)).alias("_cr"),
    )
    recent = joins.latest_day(with_base, "date")
    days, al, cr = F.col("_days"), F.col("_al"), F.col("_cr")
    alerts, crit = F.col("total_alerts"), F.col("critical_alerts")
    level = (
        F.when(days.isNull(), F.lit("NORMAL"))
        .when(_exceeds(crit, days, cr, rules.HIGH_RATIO), F.lit("HIGH"))
        .when(_exceeds(alerts, days, al, rules.MEDIUM_RATIO), F.lit("MEDIUM"))
        .otherwise(F.lit("NORMAL"))
    )
    return recent.select(
        "site_id",
        "site_name",
        F.col("total_events").alias("events_last_24h"),
        alerts.alias("alerts_last_24h"),
        crit.alias("critical_alerts_last_24h"),
        ratio_half_up(F.col("_ev"), days, 1).alias("avg_daily_events_7d"),
        ratio_half_up(al, days, 1).alias("avg_daily_alerts_7d"),
        F.coalesce(_spike(alerts, days, al), F.lit(0.0)).alias("alert_spike_pct"),
        F.col("avg_battery_pct").alias("avg_battery_last_24h"),
        level.alias("anomaly_level"),
    )


def hourly_health_preview(hourly: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` hourly rows in presentation order (hour desc, events
    desc, site_id asc with null last), numbered from 1."""
    order = [F.col("hour").desc(), F.col("event_count").desc(), F.col("site_id").asc_nulls_last()]
    return topk.view_preview(hourly, order, n)


def site_kpi_versions(arrived_events: DataFrame) -> DataFrame:
    """Every state of the daily site totals as a report at midnight showed it.

    ``arrived_events`` are clean events with ``received_at``, their first
    arrival.  One row per (date, site_id, as_of) for each midnight ``as_of``
    that saw new readings: the totals of all that had arrived before it."""
    new = arrived_events.groupBy(
        F.to_date("event_ts").alias("date"), "site_id", F.date_add(F.to_date("received_at"), 1).alias("as_of")
    ).agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.coalesce(F.col("alert_flag"), F.lit(False))).alias("total_alerts"),
        F.count_if(_critical()).alias("critical_alerts"),
    )
    so_far = Window.partitionBy("date", "site_id").orderBy("as_of")
    totals = ("total_events", "total_alerts", "critical_alerts")
    return new.withColumns({c: F.sum(c).over(so_far) for c in totals})


def region_daily_kpis(events: DataFrame, sites: DataFrame) -> DataFrame:
    """Per (date, region): events, alerts, critical alerts, distinct devices
    and distinct sites.  region is the listed site's cleaned region.

    Events are first reduced to one row per (date, site, device) with partial
    counts; the site join and the distinct counts run on that."""
    pre = events.groupBy(F.to_date("event_ts").alias("date"), "site_id", "device_id").agg(
        F.count(F.lit(1)).alias("_ev"),
        F.count_if(F.coalesce(F.col("alert_flag"), F.lit(False))).alias("_al"),
        F.count_if(_critical()).alias("_cr"),
    )
    with_region = joins.enrich_with_sites(pre, sites, ["region"])
    return with_region.groupBy("date", "region").agg(
        F.sum("_ev").alias("total_events"),
        F.sum("_al").alias("total_alerts"),
        F.sum("_cr").alias("critical_alerts"),
        F.countDistinct("device_id").alias("unique_devices_reporting"),
        F.countDistinct("site_id").alias("sites_reporting"),
    )


def anomaly_history(daily: DataFrame, window_days: int = 7) -> DataFrame:
    """Rate every (site, date) against the site's own rows of the previous
    ``window_days`` dates (absent days skipped).

    A range window over the day number, partitioned by site: each partition
    holds one row per reported day of one site, bounded by the time span."""
    d = daily.where(F.col("site_id").isNotNull())
    day_no = F.unix_date(F.col("date"))
    w = Window.partitionBy("site_id").orderBy(day_no).rangeBetween(-window_days, -1)
    x = d.select(
        "site_id", "date", "total_alerts", "critical_alerts",
        F.count(F.lit(1)).over(w).cast("int").alias("prior_days"),
        F.coalesce(F.sum("total_alerts").over(w), F.lit(0)).alias("_al"),
        F.coalesce(F.sum("critical_alerts").over(w), F.lit(0)).alias("_cr"),
    )
    days, al, cr = F.col("prior_days"), F.col("_al"), F.col("_cr")
    alerts, crit = F.col("total_alerts"), F.col("critical_alerts")
    level = (
        F.when(days == 0, F.lit("NORMAL"))
        .when(_exceeds(crit, days, cr, rules.HIGH_RATIO), F.lit("HIGH"))
        .when(_exceeds(alerts, days, al, rules.MEDIUM_RATIO), F.lit("MEDIUM"))
        .otherwise(F.lit("NORMAL"))
    )
    return x.select(
        "site_id", "date", "total_alerts", "critical_alerts", "prior_days",
        ratio_half_up(al, days, 1).alias("avg_alerts_7d"),
        F.when(days > 0, _spike(alerts, days, al)).otherwise(F.lit(0.0)).alias("alert_spike_pct"),
        level.alias("anomaly_level"),
    )


def site_signal_coverage(events: DataFrame) -> DataFrame:
    """Per (site_id, hour of day): readings, readings with a valid signal,
    their share in percent (unrounded) and the 2-decimal mean valid signal,
    to find radio dead zones by site and time of day.  A null site_id is
    its own group."""
    valid = ~F.col("signal_strength_is_invalid")
    agg = events.groupBy("site_id", "event_hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(valid).alias("valid_signal_readings"),
        mean_half_up(F.when(valid, F.col("signal_strength"))).alias("avg_valid_signal_dbm"),
    )
    return agg.select(
        "site_id", "event_hour", "readings", "valid_signal_readings",
        (F.col("valid_signal_readings") / F.col("readings") * F.lit(100.0)).alias("coverage_pct"),
        "avg_valid_signal_dbm",
    )


# -- reference SQL ------------------------------------------------------------
# DuckDB SQL for the same summaries, over the silver CTEs.  Means and ratios
# use the same exact integer rounding as the DataFrame code.

def sql_mean_half_up(x: str, digits: int = 2, scale: int = rules.READING_SCALE) -> str:
    s = f"sum(CAST(round(({x}) * {10 ** scale}) AS BIGINT))"
    n = f"count({x})"
    d = f"{n} * {10 ** (scale - digits)}"
    return (
        f"CASE WHEN {n} > 0 THEN CAST(sign({s}) AS BIGINT) * ((abs({s}) * 2 + {d}) // (2 * {d})) "
        f"/ {float(10 ** digits)} END"
    )


def sql_mean_half_even(x: str, digits: int = 1, scale: int = rules.READING_SCALE) -> str:
    s = f"sum(CAST(round(({x}) * {10 ** scale}) AS BIGINT))"
    n = f"count({x})"
    return sql_ratio(s, f"{n} * {10 ** (scale - digits)}", 0, half_even=True, scale_back=digits)


def sql_ratio(num: str, den: str, digits: int, half_even: bool = False, scale_back: int | None = None) -> str:
    """num / den rounded to `digits` decimals (integer operands, den > 0)."""
    a = f"(abs({num}) * {10 ** digits})"
    q = f"({a} // ({den}))"
    r = f"({a} % ({den}))"
    tie_up = f"({q} % 2 = 1)" if half_even else "true"
    bump = f"CASE WHEN 2 * {r} > ({den}) OR (2 * {r} = ({den}) AND {tie_up}) THEN 1 ELSE 0 END"
    div = float(10 ** (digits if scale_back is None else scale_back))
    return f"CASE WHEN ({den}) > 0 THEN CAST(sign({num}) AS BIGINT) * ({q} + {bump}) / {div} END"


_ALERT = "coalesce(alert_flag, false)"
_CRITICAL = f"alert_type IN ({', '.join(repr(t) for t in rules.CRITICAL_ALERT_TYPES)})"

GOLD_TABLES_SQL = SILVER_TABLES_SQL + f""",
site_daily_kpis AS (
    SELECT CAST(e.event_ts AS DATE) AS date, e.site_id, s.site_name, s.region, s.site_category,
           count(*) AS total_events,
           count(DISTINCT e.device_id) AS unique_devices_reporting,
           count(*) FILTER (WHERE {_ALERT}) AS total_alerts,
           count(*) FILTER (WHERE {_CRITICAL}) AS critical_alerts,
           {sql_mean_half_up('CASE WHEN NOT signal_strength_is_invalid THEN signal_strength END')}
               AS avg_signal_strength_dbm,
           {sql_mean_half_up('temperature_c')} AS avg_temperature_c,
           {sql_mean_half_up('battery_pct')} AS avg_battery_pct
    FROM silver_sensor_events e LEFT JOIN silver_sites s ON e.site_id = s.site_id
    GROUP BY ALL
),
site_hourly_health AS (
    SELECT date_trunc('hour', e.event_ts) AS hour, e.site_id, s.site_name, s.city, s.region, s.site_category,
           count(*) AS event_count,
           count(*) FILTER (WHERE {_ALERT}) AS alert_count,
           {sql_mean_half_up('temperature_c')} AS avg_temperature_c,
           {sql_mean_half_up('battery_pct')} AS avg_battery_pct,
           {sql_mean_half_up('signal_strength')} AS avg_signal_strength_dbm
    FROM silver_sensor_events e LEFT JOIN silver_sites s ON e.site_id = s.site_id
    GROUP BY ALL
),
device_alert_summary AS (
    SELECT e.device_id, e.site_id, d.device_type, d.firmware_version, d.status AS device_status,
           count(*) AS total_events,
           count(*) FILTER (WHERE {_ALERT}) AS total_alerts,
           count(*) FILTER (WHERE alert_type = 'battery_low') AS battery_low_alerts,
           count(*) FILTER (WHERE alert_type = 'temp_high') AS temp_high_alerts,
           count(*) FILTER (WHERE alert_type = 'offline') AS offline_alerts,
           count(*) FILTER (WHERE alert_type = 'motion_detected') AS motion_detected_alerts,
           {sql_mean_half_up('temperature_c')} AS avg_temperature_c,
           {sql_mean_half_up('battery_pct')} AS avg_battery_pct
    FROM silver_sensor_events e LEFT JOIN silver_devices d ON e.device_id = d.device_id
    GROUP BY ALL
)
"""

SITE_DAILY_KPIS_SQL = GOLD_TABLES_SQL + "SELECT * FROM site_daily_kpis"
SITE_HOURLY_HEALTH_SQL = GOLD_TABLES_SQL + "SELECT * FROM site_hourly_health"
DEVICE_ALERT_SUMMARY_SQL = GOLD_TABLES_SQL + "SELECT * FROM device_alert_summary"

SITE_BASELINE_SQL = GOLD_TABLES_SQL + """
SELECT site_id, count(*) AS days, avg(total_events) AS avg_daily_events,
       avg(total_alerts) AS avg_daily_alerts, avg(critical_alerts) AS avg_daily_critical
FROM site_daily_kpis GROUP BY site_id
"""

LATEST_DAY_KPIS_SQL = GOLD_TABLES_SQL + """
SELECT * FROM site_daily_kpis WHERE date = (SELECT max(date) FROM site_daily_kpis)
"""

ABNORMAL_ACTIVITY_24H_SQL = GOLD_TABLES_SQL + f""",
base AS (
    SELECT site_id, count(*) AS d, sum(total_events) AS ev, sum(total_alerts) AS al, sum(critical_alerts) AS cr
    FROM site_daily_kpis WHERE site_id IS NOT NULL GROUP BY site_id
)
SELECT r.site_id, r.site_name,
       r.total_events AS events_last_24h, r.total_alerts AS alerts_last_24h,
       r.critical_alerts AS critical_alerts_last_24h,
       {sql_ratio('b.ev', 'b.d', 1)} AS avg_daily_events_7d,
       {sql_ratio('b.al', 'b.d', 1)} AS avg_daily_alerts_7d,
       CASE WHEN b.al > 0 THEN {sql_ratio('100 * (r.total_alerts * b.d - b.al)', 'b.al', 1)} ELSE 0.0 END
           AS alert_spike_pct,
       r.avg_battery_pct AS avg_battery_last_24h,
       CASE WHEN b.d IS NULL THEN 'NORMAL'
            WHEN 2 * r.critical_alerts * b.d > 3 * b.cr THEN 'HIGH'
            WHEN 10 * r.total_alerts * b.d > 13 * b.al THEN 'MEDIUM'
            ELSE 'NORMAL' END AS anomaly_level
FROM site_daily_kpis r LEFT JOIN base b ON r.site_id = b.site_id
WHERE r.date = (SELECT max(date) FROM site_daily_kpis)
"""

HOURLY_HEALTH_PREVIEW_SQL = GOLD_TABLES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY hour DESC, event_count DESC, site_id ASC NULLS LAST) AS INTEGER)
           AS position, *
FROM site_hourly_health
ORDER BY hour DESC, event_count DESC, site_id ASC NULLS LAST
LIMIT 10
"""

REGION_DAILY_KPIS_SQL = GOLD_TABLES_SQL + f"""
SELECT CAST(e.event_ts AS DATE) AS date, s.region,
       count(*) AS total_events,
       count(*) FILTER (WHERE {_ALERT}) AS total_alerts,
       count(*) FILTER (WHERE {_CRITICAL}) AS critical_alerts,
       count(DISTINCT e.device_id) AS unique_devices_reporting,
       count(DISTINCT e.site_id) AS sites_reporting
FROM silver_sensor_events e LEFT JOIN silver_sites s ON e.site_id = s.site_id
GROUP BY ALL
"""

ANOMALY_HISTORY_SQL = GOLD_TABLES_SQL + f""",
w AS (
    SELECT site_id, date, total_alerts, critical_alerts,
           CAST(count(*) OVER prior AS INTEGER) AS prior_days,
           coalesce(sum(total_alerts) OVER prior, 0) AS al,
           coalesce(sum(critical_alerts) OVER prior, 0) AS cr
    FROM site_daily_kpis WHERE site_id IS NOT NULL
    WINDOW prior AS (PARTITION BY site_id ORDER BY date
                     RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING)
)
SELECT site_id, date, total_alerts, critical_alerts, prior_days,
       {sql_ratio('al', 'prior_days', 1)} AS avg_alerts_7d,
       CASE WHEN prior_days > 0 AND al > 0 THEN {sql_ratio('100 * (total_alerts * prior_days - al)', 'al', 1)}
            ELSE 0.0 END AS alert_spike_pct,
       CASE WHEN prior_days = 0 THEN 'NORMAL'
            WHEN 2 * critical_alerts * prior_days > 3 * cr THEN 'HIGH'
            WHEN 10 * total_alerts * prior_days > 13 * al THEN 'MEDIUM'
            ELSE 'NORMAL' END AS anomaly_level
FROM w
"""

SITE_SIGNAL_COVERAGE_SQL = GOLD_TABLES_SQL + f"""
SELECT site_id, event_hour, count(*) AS readings,
       count(*) FILTER (WHERE NOT signal_strength_is_invalid) AS valid_signal_readings,
       count(*) FILTER (WHERE NOT signal_strength_is_invalid) / count(*) * 100.0 AS coverage_pct,
       {sql_mean_half_up('CASE WHEN NOT signal_strength_is_invalid THEN signal_strength END')}
           AS avg_valid_signal_dbm
FROM silver_sensor_events GROUP BY site_id, event_hour
"""

SITE_KPI_VERSIONS_SQL = GOLD_TABLES_SQL + f"""
, arrived AS (
    SELECT event_id, event_ts, device_id, site_id, CASE WHEN NOT isnan(temperature_c) THEN temperature_c END AS t,
           CASE WHEN NOT isnan(battery_pct) THEN battery_pct END AS b,
           CASE WHEN NOT isnan(signal_strength) THEN signal_strength END AS s, alert_flag, alert_type,
           min(received_at) AS received_at
    FROM sensor_events GROUP BY ALL
), clean AS (
    SELECT * REPLACE ({sql_ts('event_ts')} AS event_ts,
                      {sql_domain('alert_type', rules.ALERT_TYPES, 'NULL')} AS alert_type)
    FROM arrived
), new AS (
    SELECT CAST(event_ts AS DATE) AS date, site_id, CAST(received_at AS DATE) + 1 AS as_of, count(*) AS ev,
           count(*) FILTER (WHERE {_ALERT}) AS al, count(*) FILTER (WHERE {_CRITICAL}) AS cr
    FROM clean WHERE event_ts IS NOT NULL GROUP BY ALL
)
SELECT date, site_id, as_of, CAST(sum(ev) OVER w AS BIGINT) AS total_events,
       CAST(sum(al) OVER w AS BIGINT) AS total_alerts, CAST(sum(cr) OVER w AS BIGINT) AS critical_alerts
FROM new WINDOW w AS (PARTITION BY date, site_id ORDER BY as_of)
"""
