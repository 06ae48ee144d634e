"""Batch pipeline stages: silver refresh, gold tables, catalog, daily run.

Each stage reads the previous stage's written output, replaces its own
output completely and reports the rows it wrote, counted from what it wrote.
Writing between stages also cuts the lineage, so a lost executor only redoes
work of the current stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from sitepulse import rules, schemas
from sitepulse.operators import joins
from sitepulse.plans import gold, silver
from sitepulse.sources import RawTables, sinks

SILVER_NAMES = ("silver_sites", "silver_devices", "silver_sensor_events")
GOLD_NAMES = (
    "gold_site_hourly_health", "gold_device_alert_summary", "gold_site_daily_kpis", "gold_abnormal_activity_24h",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


_VERSION = "version long"


def _latest_version(spark: SparkSession, silver_root: str) -> int:
    """Number of the last finished refresh, 0 if there was none."""
    finished = sinks.read_if_written(spark, table_path(silver_root, "versions"), _VERSION)
    return (finished.agg(F.max("version")).first()[0] or 0) if finished is not None else 0


def _version_root(silver_root: str, version: int) -> str:
    return table_path(silver_root, f"tables_{version % 2}")


def silver_location(spark: SparkSession, silver_root: str) -> str:
    """The folder that holds the three silver tables of the last finished refresh."""
    return _version_root(silver_root, _latest_version(spark, silver_root))


def _read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.SILVER_SCHEMAS[name]).parquet(table_path(folder, name))


def read_silver(spark: SparkSession, silver_root: str) -> dict[str, DataFrame]:
    """The three silver tables of the last finished refresh."""
    folder = silver_location(spark, silver_root)
    return {name: _read_table(spark, folder, name) for name in SILVER_NAMES}


def silver_refresh(raw: RawTables, silver_root: str, at: str | None = None) -> DataFrame:
    """Clean the raw tables and replace the three silver tables at once.

    The tables go to one of two folders, the one that readers do not use.  A
    record of the new version, written last, turns readers to it, so they
    always see three tables of one run, and a stopped refresh changes nothing.
    The folder left behind is overwritten by the next refresh.

    Devices are written first and events are flagged against the devices
    as written in the same run.  Returns (table_name, rows_written)."""
    spark = raw.events.sparkSession
    at = at or silver.utc_stamp()
    version = _latest_version(spark, silver_root) + 1
    folder = _version_root(silver_root, version)
    sinks.replace_parquet(silver.silver_sites(raw.sites, at), table_path(folder, "silver_sites"))
    sinks.replace_parquet(silver.silver_devices(raw.devices, at), table_path(folder, "silver_devices"))
    devices = _read_table(spark, folder, "silver_devices")
    by_device_day, few_inactive = True, joins.few_non_active(devices)
    events = silver.silver_events(raw.events, devices, at, None, by_device_day, few_inactive)
    sinks.replace_parquet(events, table_path(folder, "silver_sensor_events"))
    counts = written_counts(spark, folder, SILVER_NAMES)
    spark.createDataFrame([(version,)], _VERSION).coalesce(1).write.mode("append").parquet(table_path(silver_root, "versions"))
    return counts


def written_counts(spark: SparkSession, root: str, names) -> DataFrame:
    rows = [(n, spark.read.parquet(table_path(root, n)).count()) for n in names]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def silver_events_partitioned(events: DataFrame, path: str) -> DataFrame:
    """Write clean events partitioned by ``event_date`` (the whole table is
    replaced, so no partition of an earlier run survives) and return rows
    per partition, read back from the partitioned table."""
    sinks.replace_parquet(events, path, partition_by=["event_date"])
    written = events.sparkSession.read.schema(events.schema).parquet(path)
    return written.groupBy("event_date").agg(F.count(F.lit(1)).alias("row_count"))


def gold_tables(silver_tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four gold results over the silver tables."""
    events = silver_tables["silver_sensor_events"]
    sites = silver_tables["silver_sites"]
    devices = silver_tables["silver_devices"]
    daily = gold.site_daily_kpis(events, sites)
    return {
        "gold_site_hourly_health": gold.site_hourly_health(events, sites),
        "gold_device_alert_summary": gold.device_alert_summary(events, devices),
        "gold_site_daily_kpis": daily,
        "gold_abnormal_activity_24h": gold.abnormal_activity_24h(daily),
    }


def gold_materialize(spark: SparkSession, silver_root: str, gold_root: str) -> DataFrame:
    """Write the four gold results as tables, replacing earlier contents.

    The daily KPIs are written first and the abnormal-activity rating reads
    them back, so events are aggregated once for both."""
    tables = gold_tables(read_silver(spark, silver_root))
    for name in ("gold_site_hourly_health", "gold_device_alert_summary", "gold_site_daily_kpis"):
        sinks.replace_parquet(tables[name], table_path(gold_root, name))
    daily = spark.read.parquet(table_path(gold_root, "gold_site_daily_kpis"))
    sinks.replace_parquet(gold.abnormal_activity_24h(daily), table_path(gold_root, "gold_abnormal_activity_24h"))
    return written_counts(spark, gold_root, GOLD_NAMES)


# -- catalog ------------------------------------------------------------------
# Spark SQL text for the four gold views, over the catalog tables.  The
# rounding is the same exact integer arithmetic as the DataFrame code.

def _mean2(x: str) -> str:
    s = f"sum(CAST(round(({x}) * 1000) AS BIGINT))"
    n = f"count({x})"
    d = f"({n} * 10)"
    return f"CASE WHEN {n} > 0 THEN CAST(sign({s}) AS BIGINT) * ((abs({s}) * 2 + {d}) div (2 * {d})) / CAST(100 AS DOUBLE) END"


def _ratio1(num: str, den: str) -> str:
    return (f"CASE WHEN ({den}) > 0 THEN CAST(sign({num}) AS BIGINT) * "
            f"((abs({num}) * 20 + ({den})) div (2 * ({den}))) / CAST(10 AS DOUBLE) END")


def gold_view_sql(db: str) -> dict[str, str]:
    """SELECT text of the four gold views over ``db``'s silver tables."""
    hour = "make_timestamp_ntz(year(e.event_ts), month(e.event_ts), day(e.event_ts), hour(e.event_ts), 0, 0)"
    alert = "coalesce(e.alert_flag, false)"
    daily = f"""
        SELECT CAST(e.event_ts AS DATE) AS date, e.site_id, s.site_name, s.region, s.site_category,
               count(*) AS total_events, count(DISTINCT e.device_id) AS unique_devices_reporting,
               count_if({alert}) AS total_alerts,
               count_if(e.alert_type IN ('temp_high', 'offline')) AS critical_alerts,
               {_mean2('CASE WHEN NOT e.signal_strength_is_invalid THEN e.signal_strength END')}
                   AS avg_signal_strength_dbm,
               {_mean2('e.temperature_c')} AS avg_temperature_c,
               {_mean2('e.battery_pct')} AS avg_battery_pct
        FROM {db}.silver_sensor_events e LEFT JOIN {db}.silver_sites s ON e.site_id = s.site_id
        GROUP BY CAST(e.event_ts AS DATE), e.site_id, s.site_name, s.region, s.site_category"""
    return {
        "vw_site_hourly_health": f"""
        SELECT {hour} AS hour, e.site_id, s.site_name, s.city, s.region, s.site_category,
               count(*) AS event_count, count_if({alert}) AS alert_count,
               {_mean2('e.temperature_c')} AS avg_temperature_c,
               {_mean2('e.battery_pct')} AS avg_battery_pct,
               {_mean2('e.signal_strength')} AS avg_signal_strength_dbm
        FROM {db}.silver_sensor_events e LEFT JOIN {db}.silver_sites s ON e.site_id = s.site_id
        GROUP BY {hour}, e.site_id, s.site_name, s.city, s.region, s.site_category""",
        "vw_device_alert_summary": f"""
        SELECT e.device_id, e.site_id, d.device_type, d.firmware_version, d.status AS device_status,
               count(*) AS total_events, count_if({alert}) AS total_alerts,
               count_if(e.alert_type = 'battery_low') AS battery_low_alerts,
               count_if(e.alert_type = 'temp_high') AS temp_high_alerts,
               count_if(e.alert_type = 'offline') AS offline_alerts,
               count_if(e.alert_type = 'motion_detected') AS motion_detected_alerts,
               {_mean2('e.temperature_c')} AS avg_temperature_c,
               {_mean2('e.battery_pct')} AS avg_battery_pct
        FROM {db}.silver_sensor_events e LEFT JOIN {db}.silver_devices d ON e.device_id = d.device_id
        GROUP BY e.device_id, e.site_id, d.device_type, d.firmware_version, d.status""",
        "vw_site_daily_kpis": daily,
        "vw_abnormal_activity_24h": f"""
        WITH daily AS (SELECT * FROM {db}.vw_site_daily_kpis),
        base AS (SELECT site_id, count(*) AS d, sum(total_events) AS ev, sum(total_alerts) AS al,
                        sum(critical_alerts) AS cr
                 FROM daily WHERE site_id IS NOT NULL GROUP BY site_id)
        SELECT r.site_id, r.site_name, r.total_events AS events_last_24h, r.total_alerts AS alerts_last_24h,
               r.critical_alerts AS critical_alerts_last_24h,
               {_ratio1('b.ev', 'b.d')} AS avg_daily_events_7d,
               {_ratio1('b.al', 'b.d')} AS avg_daily_alerts_7d,
               coalesce(CASE WHEN b.al > 0 THEN {_ratio1('100 * (r.total_alerts * b.d - b.al)', 'b.al')} END, 0.0)
                   AS alert_spike_pct,
               r.avg_battery_pct AS avg_battery_last_24h,
               CASE WHEN b.d IS NULL THEN 'NORMAL'
                    WHEN 2 * r.critical_alerts * b.d > 3 * b.cr THEN 'HIGH'
                    WHEN 10 * r.total_alerts * b.d > 13 * b.al THEN 'MEDIUM'
                    ELSE 'NORMAL' END AS anomaly_level
        FROM daily r LEFT JOIN base b ON r.site_id = b.site_id
        WHERE r.date = (SELECT max(date) FROM daily)""",
    }


def external_tables(spark: SparkSession, db: str, silver_root: str) -> None:
    """Create ``db`` and the three silver tables as external Parquet tables
    over ``silver_root``, without the load stamp.  Tables that exist are moved
    to this folder, so the latest refresh shows."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    folder = silver_location(spark, silver_root)
    for name in SILVER_NAMES:
        cols = schemas.ddl(schemas.without_stamp(schemas.SILVER_SCHEMAS[name]))
        location = table_path(folder, name)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{name} ({cols}) USING parquet LOCATION '{location}'")
        spark.sql(f"ALTER TABLE {db}.{name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(f"{db}.{name}")


def gold_view_catalog(spark: SparkSession, db: str) -> list[str]:
    """Create or replace the four gold views of ``db`` for ad-hoc SQL."""
    views = gold_view_sql(db)
    for view, sql in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {db}.{view} AS {sql}")
    return list(views)


def catalog_publish(spark: SparkSession, db: str, silver_root: str) -> DataFrame:
    """Register the silver tables and publish the four gold views.

    Idempotent: the database and tables are created only if missing, the
    views are replaced.  Returns (object_name, object_kind, row_count)."""
    external_tables(spark, db, silver_root)
    views = gold_view_catalog(spark, db)
    rows = [(n, "table", spark.table(f"{db}.{n}").count()) for n in SILVER_NAMES]
    rows += [(v, "view", spark.table(f"{db}.{v}").count()) for v in views]
    return spark.createDataFrame(rows, "object_name string, object_kind string, row_count bigint")


#: Per gold view: its key, and its columns of event and alert counts.
_VIEW_COUNTS = {
    "vw_site_hourly_health": (["hour", "site_id"], "event_count", "alert_count"),
    "vw_device_alert_summary": (["device_id", "site_id"], "total_events", "total_alerts"),
    "vw_site_daily_kpis": (["date", "site_id"], "total_events", "total_alerts"),
    "vw_abnormal_activity_24h": (["site_id"], "events_last_24h", "alerts_last_24h"),
}

#: The order in which views are written out for reading.
_VIEW_ORDER = {
    "vw_device_alert_summary": ["total_alerts"],
    "vw_site_daily_kpis": ["date", "total_events"],
    "vw_abnormal_activity_24h": ["alert_spike_pct"],
}


def gold_views_check(spark: SparkSession, db: str, out_root: str) -> DataFrame:
    """Read the published views in full, write three of them in reading order
    (largest first) under ``out_root``, and compare all with the clean events.

    One row per view: its rows, repeated keys, events and alerts, the same two
    counted without the view, and whether all agree."""
    for view, order in _VIEW_ORDER.items():
        ordered = spark.table(f"{db}.{view}").orderBy(*[F.col(c).desc() for c in order])
        sinks.replace_parquet(ordered, table_path(out_root, view))
    events = spark.table(f"{db}.silver_sensor_events")
    days = events.groupBy(F.to_date("event_ts").alias("d")).agg(
        F.count(F.lit(1)).alias("e"), F.count_if(F.col("alert_flag")).alias("a"))
    total = days.agg(F.sum("e"), F.sum("a"), F.max_by("e", "d"), F.max_by("a", "d")).first()
    rows = []
    for view, (key, events_in, alerts_in) in _VIEW_COUNTS.items():
        groups = spark.table(f"{db}.{view}").groupBy(*key).agg(
            F.count(F.lit(1)).alias("n"), F.sum(events_in).alias("e"), F.sum(alerts_in).alias("a"))
        n, keys, e, a = (v or 0 for v in groups.agg(F.sum("n"), F.count(F.lit(1)), F.sum("e"), F.sum("a")).first())
        want = tuple(v or 0 for v in (total[2:] if view == "vw_abnormal_activity_24h" else total[:2]))
        rows.append((view, n, n - keys, e, a, *want, n == keys and (e, a) == want))
    return spark.createDataFrame(
        rows, "view_name string, row_count bigint, duplicate_keys bigint, view_events bigint, view_alerts bigint, "
              "clean_events bigint, clean_alerts bigint, passed boolean")


# -- daily batch run ----------------------------------------------------------

class StageFailed(RuntimeError):
    """A stage of the daily run failed; later stages did not start."""


def _state_path(root: str, stage: str) -> str:
    return f"{root.rstrip('/')}/_state/{stage}"


_REPORT = "stage string, output_name string, rows_written bigint"


def _unfinished_run(spark: SparkSession, root: str) -> str | None:
    """Id of the latest run over ``root`` if it was stopped before its end."""
    latest = sinks.read_if_written(spark, _state_path(root, "latest_run"), "run string, finished boolean")
    row = latest.first() if latest is not None else None
    return row.run if row and not row.finished else None


def _mark_run(spark: SparkSession, root: str, run: str, finished: bool) -> None:
    record = spark.createDataFrame([(run, finished)], "run string, finished boolean")
    sinks.replace_parquet(record.coalesce(1), _state_path(root, "latest_run"))


def _done(spark: SparkSession, root: str, run: str, stage: str) -> DataFrame | None:
    report = sinks.read_if_written(spark, _state_path(root, f"{run}/{stage}"), _REPORT)
    return None if report is None or report.isEmpty() else report


STAGES = ("bronze", "silver", "gold", "dashboard")


def run_stage(spark: SparkSession, stage: str, root: str, raw: RawTables | None = None, at: str | None = None) -> DataFrame:
    """Run one stage under ``root``; returns (output_name, rows_written).

    Only ``bronze`` needs the raw tables; the others read what earlier stages
    wrote.  Every stage replaces its outputs completely."""
    from sitepulse.plans import dashboard, rollup
    from sitepulse.sources import landing

    silver_root = f"{root}/silver"
    if stage == "bronze":
        rep = landing.land_tables({"site_master": raw.sites, "devices": raw.devices, "sensor_events": raw.events}, root)
        return rep.select(F.concat(F.lit("raw/"), "table_name").alias("output_name"), F.col("rows_landed").alias("rows_written"))
    if stage == "silver":
        sites, devices, events = (landing.scan_landed(spark, root, t) for t in ("site_master", "devices", "sensor_events"))
        landed = RawTables(sites=sites, devices=devices, events=events)
        return silver_refresh(landed, silver_root, at).withColumnRenamed("table_name", "output_name")
    if stage == "gold":
        return gold_materialize(spark, silver_root, f"{root}/gold").withColumnRenamed("table_name", "output_name")
    s = read_silver(spark, silver_root)
    sums_path, path = (f"{root}/dashboard/{name}" for name in ("event_sums", "dashboard_datasets"))
    sinks.replace_parquet(rollup.event_sums(s["silver_sensor_events"]), sums_path)
    sums = spark.read.parquet(sums_path)
    sinks.replace_parquet(dashboard.all_datasets(sums, s["silver_sites"], s["silver_devices"]), path)
    return spark.createDataFrame(
        [("dashboard_datasets", spark.read.parquet(path).count())], "output_name string, rows_written bigint")


def stage_inputs(stage: str, source_dir: str, root: str) -> list[tuple[str, ...]]:
    """Folders and files that a stage reads; of each tuple one is enough."""
    if stage == "bronze":
        return [(f"{source_dir}/{t}.parquet", f"{source_dir}/{t}.csv") for t in rules.RAW_TABLES]
    if stage == "silver":
        return [(f"{root}/raw/{t}",) for t in rules.RAW_TABLES]
    return [(table_path(f"{root}/silver", "versions"),)]


def daily_batch_run(raw: RawTables, root: str, resume: bool = True, at: str | None = None) -> DataFrame:
    """Land, refresh silver, materialise gold and write the dashboard data,
    in that order, each stage reading what the previous one wrote.

    After a stage succeeds its report is written under ``<root>/_state``.
    If the latest run was stopped, the next one with ``resume`` skips the
    stages it had reported and redoes the rest, each of which replaces its
    outputs completely, so it ends in the same state as an uninterrupted one.
    Once a run has finished, the next starts anew on the tables as they are.  A failing
    stage stops the run with ``StageFailed``.  Returns
    (stage, output_name, rows_written) for every output."""
    spark = raw.events.sparkSession
    root = root.rstrip("/")
    run_id = (_unfinished_run(spark, root) if resume else None) or uuid.uuid4().hex
    _mark_run(spark, root, run_id, finished=False)
    reports = []
    for stage in STAGES:
        done = _done(spark, root, run_id, stage)
        if done is None:
            try:
                rep = run_stage(spark, stage, root, raw, at).select(F.lit(stage).alias("stage"), "output_name", "rows_written")
            except Exception as exc:
                raise StageFailed(f"stage '{stage}' failed: {exc}") from exc
            path = _state_path(root, f"{run_id}/{stage}")
            sinks.replace_parquet(rep.coalesce(1), path)
            done = spark.read.schema(_REPORT).parquet(path)
        reports.append(done)
    _mark_run(spark, root, run_id, finished=True)
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


# -- reference SQL ------------------------------------------------------------
# Row counts the writing jobs report, stated over the raw tables.

SILVER_REFRESH_SQL = gold.GOLD_TABLES_SQL + """
SELECT 'silver_sites' AS table_name, count(*) AS rows_written FROM silver_sites
UNION ALL SELECT 'silver_devices', count(*) FROM silver_devices
UNION ALL SELECT 'silver_sensor_events', count(*) FROM silver_sensor_events
"""

SILVER_EVENTS_PARTITIONED_SQL = gold.GOLD_TABLES_SQL + """
SELECT event_date, count(*) AS row_count FROM silver_sensor_events GROUP BY event_date
"""

GOLD_MATERIALIZE_SQL = gold.GOLD_TABLES_SQL + """
SELECT 'gold_site_hourly_health' AS table_name, count(*) AS rows_written FROM site_hourly_health
UNION ALL SELECT 'gold_device_alert_summary', count(*) FROM device_alert_summary
UNION ALL SELECT 'gold_site_daily_kpis', count(*) FROM site_daily_kpis
UNION ALL SELECT 'gold_abnormal_activity_24h', count(*) FROM site_daily_kpis
    WHERE date = (SELECT max(date) FROM site_daily_kpis)
"""

CATALOG_PUBLISH_SQL = gold.GOLD_TABLES_SQL + """
SELECT 'silver_sites' AS object_name, 'table' AS object_kind, count(*) AS row_count FROM silver_sites
UNION ALL SELECT 'silver_devices', 'table', count(*) FROM silver_devices
UNION ALL SELECT 'silver_sensor_events', 'table', count(*) FROM silver_sensor_events
UNION ALL SELECT 'vw_site_hourly_health', 'view', count(*) FROM site_hourly_health
UNION ALL SELECT 'vw_device_alert_summary', 'view', count(*) FROM device_alert_summary
UNION ALL SELECT 'vw_site_daily_kpis', 'view', count(*) FROM site_daily_kpis
UNION ALL SELECT 'vw_abnormal_activity_24h', 'view', count(*) FROM site_daily_kpis
    WHERE date = (SELECT max(date) FROM site_daily_kpis)
"""

BRONZE_LANDING_SQL = """
SELECT 'site_master' AS table_name, count(*) AS rows_landed FROM site_master
UNION ALL SELECT 'devices', count(*) FROM devices
UNION ALL SELECT 'sensor_events', count(*) FROM sensor_events
"""


def daily_batch_run_sql() -> str:
    """Reference SQL for the rows the daily run reports."""
    from sitepulse.plans.dashboard import DASHBOARD_DATASETS_SQL, DASHBOARD_TABLES_SQL

    dashboard_body = DASHBOARD_DATASETS_SQL[len(DASHBOARD_TABLES_SQL):]
    return DASHBOARD_TABLES_SQL + f""",
dashboard_rows AS ({dashboard_body})
SELECT 'bronze' AS stage, 'raw/site_master' AS output_name, count(*) AS rows_written FROM site_master
UNION ALL SELECT 'bronze', 'raw/devices', count(*) FROM devices
UNION ALL SELECT 'bronze', 'raw/sensor_events', count(*) FROM sensor_events
UNION ALL SELECT 'silver', 'silver_sites', count(*) FROM silver_sites
UNION ALL SELECT 'silver', 'silver_devices', count(*) FROM silver_devices
UNION ALL SELECT 'silver', 'silver_sensor_events', count(*) FROM silver_sensor_events
UNION ALL SELECT 'gold', 'gold_site_hourly_health', count(*) FROM site_hourly_health
UNION ALL SELECT 'gold', 'gold_device_alert_summary', count(*) FROM device_alert_summary
UNION ALL SELECT 'gold', 'gold_site_daily_kpis', count(*) FROM site_daily_kpis
UNION ALL SELECT 'gold', 'gold_abnormal_activity_24h', count(*) FROM site_daily_kpis
    WHERE date = (SELECT max(date) FROM site_daily_kpis)
UNION ALL SELECT 'dashboard', 'dashboard_datasets', count(*) FROM dashboard_rows
"""

GOLD_VIEWS_CHECK_SQL = gold.GOLD_TABLES_SQL + """
, total AS (
    SELECT count(*) AS e, count(*) FILTER (WHERE alert_flag) AS a,
           count(*) FILTER (WHERE event_date = last_date) AS last_e,
           count(*) FILTER (WHERE alert_flag AND event_date = last_date) AS last_a
    FROM silver_sensor_events, (SELECT max(event_date) AS last_date FROM silver_sensor_events)
), views AS (
    SELECT 'vw_site_hourly_health' AS view_name, count(*) AS n FROM site_hourly_health
    UNION ALL SELECT 'vw_device_alert_summary', count(*) FROM device_alert_summary
    UNION ALL SELECT 'vw_site_daily_kpis', count(*) FROM site_daily_kpis
)
SELECT view_name, n AS row_count, 0 AS duplicate_keys, e AS view_events, a AS view_alerts, e AS clean_events,
       a AS clean_alerts, true AS passed
FROM views, total
UNION ALL
SELECT 'vw_abnormal_activity_24h', (SELECT count(*) FROM site_daily_kpis WHERE date = (SELECT max(date) FROM site_daily_kpis)),
       0, last_e, last_a, last_e, last_a, true
FROM total
"""

STAGE_COMMANDS_SQL = f"""
SELECT stage, 0 AS exit_status, count(*) AS outputs, CAST(sum(rows_written) AS BIGINT) AS rows_written
FROM ({daily_batch_run_sql()}) GROUP BY stage
"""
