"""Dashboard datasets: headline cards and the chart series behind them.

Unlike the gold summaries, the dashboard drops rows with a null grouping key
(a site or device that is unknown cannot be charted) and rounds to one
decimal half to even.  Top-k lists sort and cut with one TakeOrderedAndProject
before any join, so only k rows meet the dimension.

All charts are drawn from ``rollup.event_sums``, passed as ``sums``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from sitepulse.functions import mean_from_sums, ratio_half_even
from sitepulse.operators import clean, joins, topk
from sitepulse.plans.gold import GOLD_TABLES_SQL, sql_mean_half_even, sql_ratio


def kpi_cards(sums: DataFrame) -> DataFrame:
    """One row: total events, total alerts, alert rate in percent (1 decimal,
    half to even) and the number of distinct devices that reported."""
    agg = sums.agg(
        F.coalesce(F.sum("events"), F.lit(0)).alias("total_events"),
        F.coalesce(F.sum("alerts"), F.lit(0)).alias("total_alerts"),
        F.countDistinct("device_id").alias("unique_devices"),
    )
    return agg.select(
        "total_events", "total_alerts",
        ratio_half_even(F.col("total_alerts") * 100, F.col("total_events"), 1).alias("alert_rate"),
        "unique_devices",
    )


def top_alert_devices(sums: DataFrame, devices: DataFrame, k: int = 5) -> DataFrame:
    """The k devices with most flagged events (ties by device_id), with the
    listed type and home site and a chart label 'id (type)'."""
    counts = (
        sums.where((F.col("alerts") > 0) & F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.sum("alerts").alias("alert_count"))
    )
    ranked = topk.top_k(counts, "alert_count", "device_id", k)
    out = joins.enrich_with_devices(ranked, devices, ["device_type", "site_id"])
    label = F.concat(F.col("device_id"), F.lit(" ("), F.coalesce(F.col("device_type"), F.lit("?")), F.lit(")"))
    return out.select("rank", "device_id", "alert_count", "device_type", "site_id", label.alias("label"))


def daily_trend(sums: DataFrame, sites: DataFrame) -> DataFrame:
    """Events per (date, site) with the site name; null sites left out."""
    agg = (
        sums.where(F.col("site_id").isNotNull())
        .groupBy(F.col("date").alias("event_date"), "site_id")
        .agg(F.sum("events").alias("event_count"))
    )
    return joins.enrich_with_sites(agg, sites, ["site_name"]).select("event_date", "site_id", "event_count", "site_name")


def _mean_battery(digits: int = 1, half_even: bool = True) -> Column:
    return mean_from_sums(F.sum("battery_sum"), F.sum("battery_count"), digits, half_even=half_even).alias("avg_battery_pct")


def battery_by_type(sums: DataFrame, devices: DataFrame) -> DataFrame:
    """Mean battery (1 decimal, half to even) per listed device type; unlisted
    devices drop out."""
    per_device = (
        sums.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.sum("battery_sum").alias("battery_sum"), F.sum("battery_count").alias("battery_count"))
    )
    typed = per_device.join(devices.select("device_id", "device_type"), "device_id", "inner")
    return typed.where(F.col("device_type").isNotNull()).groupBy("device_type").agg(_mean_battery())


def battery_by_site(sums: DataFrame, sites: DataFrame) -> DataFrame:
    """Mean battery (1 decimal, half to even) per non-null site, with the
    site name (null when the site is unlisted; the row stays)."""
    agg = sums.where(F.col("site_id").isNotNull()).groupBy("site_id").agg(_mean_battery())
    return joins.enrich_with_sites(agg, sites, ["site_name"]).select("site_id", "avg_battery_pct", "site_name")


def alert_breakdown(sums: DataFrame) -> DataFrame:
    """Events per non-null cleaned alert type, whatever the flag says."""
    return clean.filter_alerts(sums, by="type").groupBy("alert_type").agg(F.sum("events").alias("count"))


def top_sites(trend: DataFrame, k: int = 5) -> DataFrame:
    """The k site names with most events (sites sharing a name are summed)."""
    sums = (
        trend.where(F.col("site_name").isNotNull())
        .groupBy("site_name")
        .agg(F.sum("event_count").alias("event_count"))
    )
    return topk.top_k(sums, "event_count", "site_name", k).select("rank", "site_name", "event_count")


def top_sites_trend(trend: DataFrame, top: DataFrame) -> DataFrame:
    """Zero-filled daily series of the top site names over every date seen
    at any site (the axis is not a calendar)."""
    sums = (
        trend.join(top.select("site_name"), "site_name", "left_semi")
        .groupBy("site_name", "event_date")
        .agg(F.sum("event_count").alias("event_count"))
    )
    dense = joins.densify_daily(top.select("rank", "site_name"), sums, trend, "site_name", "event_date", "event_count")
    return dense.select("rank", "site_name", "event_date", "event_count")


def dashboard_datasets(
    cards: DataFrame,
    top_devices: DataFrame,
    trend_series: DataFrame,
    by_type: DataFrame,
    breakdown: DataFrame,
    by_site: DataFrame,
) -> DataFrame:
    """All cards and chart series as one long table
    (chart, series, label, position, value)."""
    def frame(df, chart, series, label, position, value):
        return df.select(
            F.lit(chart).alias("chart"), series.cast("string").alias("series"), label.cast("string").alias("label"),
            position.cast("int").alias("position"), value.cast("double").alias("value"),
        )

    null = F.lit(None)
    kpi = cards.select(F.explode(F.array(
        F.struct(F.lit("total_events").alias("l"), F.lit(1).alias("p"), F.col("total_events").cast("double").alias("v")),
        F.struct(F.lit("total_alerts").alias("l"), F.lit(2).alias("p"), F.col("total_alerts").cast("double").alias("v")),
        F.struct(F.lit("alert_rate").alias("l"), F.lit(3).alias("p"), F.col("alert_rate").cast("double").alias("v")),
        F.struct(F.lit("unique_devices").alias("l"), F.lit(4).alias("p"), F.col("unique_devices").cast("double").alias("v")),
    )).alias("k")).select("k.*")
    axis_pos = F.dense_rank().over(Window.orderBy("event_date"))
    trend = trend_series.select("site_name", "event_date", "event_count", axis_pos.alias("_pos"))
    parts = [
        frame(kpi, "kpi", null, F.col("l"), F.col("p"), F.col("v")),
        frame(top_devices, "top_devices", null, F.col("label"), F.col("rank"), F.col("alert_count")),
        frame(trend, "daily_trend", F.col("site_name"), F.date_format("event_date", "yyyy-MM-dd"),
              F.col("_pos"), F.col("event_count")),
        frame(by_type, "battery_by_type", null, F.col("device_type"),
              F.row_number().over(Window.orderBy(F.col("avg_battery_pct").asc_nulls_last(), F.col("device_type"))),
              F.col("avg_battery_pct")),
        frame(breakdown, "alert_breakdown", null, F.col("alert_type"),
              F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("alert_type"))), F.col("count")),
        frame(by_site, "battery_by_site", null, F.col("site_name"),
              F.row_number().over(Window.orderBy(F.col("avg_battery_pct").asc_nulls_last(), F.col("site_id"))),
              F.col("avg_battery_pct")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def all_datasets(sums: DataFrame, sites: DataFrame, devices: DataFrame) -> DataFrame:
    """The long dashboard table."""
    trend = daily_trend(sums, sites)
    return dashboard_datasets(
        kpi_cards(sums),
        top_alert_devices(sums, devices),
        top_sites_trend(trend, top_sites(trend)),
        battery_by_type(sums, devices),
        alert_breakdown(sums),
        battery_by_site(sums, sites),
    )


def bi_rollups(sums: DataFrame, sites: DataFrame, devices: DataFrame, k: int = 5) -> DataFrame:
    """BI measures as rows (metric, label, label2, value): total events and
    alerts, the top k devices by alerts, events by date and site name, and, per
    device type, the mean of its devices' mean battery at each site."""
    daily = joins.enrich_with_sites(
        sums.groupBy("date", "site_id").agg(F.sum("events").alias("total_events"), F.sum("alerts").alias("total_alerts")),
        sites, ["site_name"])
    summary = joins.enrich_with_devices(
        sums.groupBy("device_id", "site_id").agg(F.sum("alerts").alias("total_alerts"), _mean_battery(2, half_even=False)),
        devices, ["device_type"])

    def shape(df, metric, label, label2, value):
        return df.select(F.lit(metric).alias("metric"), label.cast("string").alias("label"),
                         label2.cast("string").alias("label2"), value.cast("double").alias("value"))

    null = F.lit(None)
    totals = daily.agg(F.sum("total_events").alias("e"), F.sum("total_alerts").alias("a"))
    dev = (summary.where(F.col("device_id").isNotNull()).groupBy("device_id")
           .agg(F.sum("total_alerts").alias("v")))
    top = dev.orderBy(F.col("v").desc(), F.col("device_id").asc()).limit(k)
    by_date_site = daily.groupBy("date", "site_name").agg(F.sum("total_events").alias("v"))
    by_type = (summary.where(F.col("device_type").isNotNull()).groupBy("device_type")
               .agg(F.avg("avg_battery_pct").alias("v")))
    parts = [
        shape(totals, "total_events", null, null, F.col("e")),
        shape(totals, "total_alerts", null, null, F.col("a")),
        shape(top, "top_device", F.col("device_id"), null, F.col("v")),
        shape(by_date_site, "events_by_date_site", F.date_format("date", "yyyy-MM-dd"), F.col("site_name"), F.col("v")),
        shape(by_type, "battery_by_type", F.col("device_type"), null, F.col("v")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- reference SQL ------------------------------------------------------------

DASHBOARD_TABLES_SQL = GOLD_TABLES_SQL + f""",
kpi_cards AS (
    SELECT count(*) AS total_events,
           count(*) FILTER (WHERE coalesce(alert_flag, false)) AS total_alerts,
           {sql_ratio('100 * count(*) FILTER (WHERE coalesce(alert_flag, false))', 'count(*)', 1, half_even=True)}
               AS alert_rate,
           count(DISTINCT device_id) AS unique_devices
    FROM silver_sensor_events
),
top_alert_devices AS (
    SELECT CAST(row_number() OVER (ORDER BY c.alert_count DESC, c.device_id) AS INTEGER) AS rank,
           c.device_id, c.alert_count, d.device_type, d.site_id,
           c.device_id || ' (' || coalesce(d.device_type, '?') || ')' AS label
    FROM (SELECT device_id, count(*) AS alert_count FROM silver_sensor_events
          WHERE coalesce(alert_flag, false) AND device_id IS NOT NULL GROUP BY device_id
          ORDER BY alert_count DESC, device_id LIMIT 5) c
    LEFT JOIN silver_devices d ON c.device_id = d.device_id
),
daily_trend AS (
    SELECT t.event_date, t.site_id, t.event_count, s.site_name
    FROM (SELECT CAST(event_ts AS DATE) AS event_date, site_id, count(*) AS event_count
          FROM silver_sensor_events WHERE site_id IS NOT NULL GROUP BY ALL) t
    LEFT JOIN silver_sites s ON t.site_id = s.site_id
),
battery_by_type AS (
    SELECT d.device_type, {sql_mean_half_even('e.battery_pct')} AS avg_battery_pct
    FROM silver_sensor_events e JOIN silver_devices d ON e.device_id = d.device_id
    WHERE d.device_type IS NOT NULL
    GROUP BY d.device_type
),
battery_by_site AS (
    SELECT b.site_id, b.avg_battery_pct, s.site_name
    FROM (SELECT site_id, {sql_mean_half_even('battery_pct')} AS avg_battery_pct
          FROM silver_sensor_events WHERE site_id IS NOT NULL GROUP BY site_id) b
    LEFT JOIN silver_sites s ON b.site_id = s.site_id
),
alert_breakdown AS (
    SELECT alert_type, count(*) AS count FROM silver_sensor_events
    WHERE alert_type IS NOT NULL GROUP BY alert_type
),
top_sites AS (
    SELECT CAST(row_number() OVER (ORDER BY event_count DESC, site_name) AS INTEGER) AS rank, site_name, event_count
    FROM (SELECT site_name, sum(event_count) AS event_count FROM daily_trend
          WHERE site_name IS NOT NULL GROUP BY site_name
          ORDER BY event_count DESC, site_name LIMIT 5)
),
top_sites_trend AS (
    SELECT g.rank, g.site_name, g.event_date, CAST(coalesce(sum(d.event_count), 0) AS BIGINT) AS event_count
    FROM (SELECT rank, site_name, unnest((SELECT list(DISTINCT event_date) FROM daily_trend)) AS event_date
          FROM top_sites) g
    LEFT JOIN daily_trend d ON d.site_name = g.site_name AND d.event_date = g.event_date
    GROUP BY ALL
)
"""

KPI_CARDS_SQL = DASHBOARD_TABLES_SQL + "SELECT * FROM kpi_cards"
TOP_ALERT_DEVICES_SQL = DASHBOARD_TABLES_SQL + "SELECT * FROM top_alert_devices"
DAILY_TREND_SQL = DASHBOARD_TABLES_SQL + "SELECT * FROM daily_trend"
BATTERY_BY_TYPE_SQL = DASHBOARD_TABLES_SQL + "SELECT * FROM battery_by_type"
BATTERY_BY_SITE_SQL = DASHBOARD_TABLES_SQL + "SELECT * FROM battery_by_site"
ALERT_BREAKDOWN_SQL = DASHBOARD_TABLES_SQL + "SELECT * FROM alert_breakdown"
TOP_SITES_SQL = DASHBOARD_TABLES_SQL + "SELECT * FROM top_sites"
TOP_SITES_TREND_SQL = DASHBOARD_TABLES_SQL + "SELECT * FROM top_sites_trend"

DASHBOARD_DATASETS_SQL = DASHBOARD_TABLES_SQL + """
SELECT 'kpi' AS chart, CAST(NULL AS VARCHAR) AS series, l AS label, CAST(p AS INTEGER) AS position,
       CAST(v AS DOUBLE) AS value
FROM (SELECT 'total_events' AS l, 1 AS p, CAST(total_events AS DOUBLE) AS v FROM kpi_cards
      UNION ALL SELECT 'total_alerts', 2, CAST(total_alerts AS DOUBLE) FROM kpi_cards
      UNION ALL SELECT 'alert_rate', 3, alert_rate FROM kpi_cards
      UNION ALL SELECT 'unique_devices', 4, CAST(unique_devices AS DOUBLE) FROM kpi_cards)
UNION ALL
SELECT 'top_devices', NULL, label, rank, CAST(alert_count AS DOUBLE) FROM top_alert_devices
UNION ALL
SELECT 'daily_trend', site_name, strftime(event_date, '%Y-%m-%d'),
       CAST(dense_rank() OVER (ORDER BY event_date) AS INTEGER), CAST(event_count AS DOUBLE)
FROM top_sites_trend
UNION ALL
SELECT 'battery_by_type', NULL, device_type,
       CAST(row_number() OVER (ORDER BY avg_battery_pct ASC NULLS LAST, device_type) AS INTEGER), avg_battery_pct
FROM battery_by_type
UNION ALL
SELECT 'alert_breakdown', NULL, alert_type,
       CAST(row_number() OVER (ORDER BY count DESC, alert_type) AS INTEGER), CAST(count AS DOUBLE)
FROM alert_breakdown
UNION ALL
SELECT 'battery_by_site', NULL, site_name,
       CAST(row_number() OVER (ORDER BY avg_battery_pct ASC NULLS LAST, site_id) AS INTEGER), avg_battery_pct
FROM battery_by_site
"""

BI_ROLLUPS_SQL = DASHBOARD_TABLES_SQL + """
SELECT 'total_events' AS metric, CAST(NULL AS VARCHAR) AS label, CAST(NULL AS VARCHAR) AS label2,
       CAST(sum(total_events) AS DOUBLE) AS value FROM site_daily_kpis
UNION ALL
SELECT 'total_alerts', NULL, NULL, CAST(sum(total_alerts) AS DOUBLE) FROM site_daily_kpis
UNION ALL
SELECT 'top_device', device_id, NULL, CAST(v AS DOUBLE)
FROM (SELECT device_id, sum(total_alerts) AS v FROM device_alert_summary WHERE device_id IS NOT NULL
      GROUP BY device_id ORDER BY v DESC, device_id LIMIT 5)
UNION ALL
SELECT 'events_by_date_site', strftime(date, '%Y-%m-%d'), site_name, CAST(sum(total_events) AS DOUBLE)
FROM site_daily_kpis GROUP BY date, site_name
UNION ALL
SELECT 'battery_by_type', device_type, NULL, avg(avg_battery_pct)
FROM device_alert_summary WHERE device_type IS NOT NULL GROUP BY device_type
"""
