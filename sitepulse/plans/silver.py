"""Silver layer: the three raw tables cleaned into typed, deduplicated tables.

- ``silver_sites``: first register line per site id wins; names stripped,
  city and region title-cased, category checked against the allowed list.
- ``silver_devices``: last register line per device id wins; type and status
  normalised and checked, install dates parsed.
- ``silver_events``: exact repeats and bad times dropped, alert types
  normalised, missing batteries imputed with the site median, bad signals
  nulled and flagged, temperatures clamped, date parts and the inactive-device
  flag added.  The order of the steps matters: repeats go first, medians are
  taken after the time filter.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, functions as F

from sitepulse import rules
from sitepulse.functions import parse_strict_ts
from sitepulse.operators import clean, joins
from sitepulse.schemas import (
    LOAD_STAMP,
    READING_COLUMNS,
    READING_DOUBLES,
    SILVER_DEVICES,
    SILVER_EVENT_COLUMNS,
    SILVER_SITES,
)


def utc_stamp() -> str:
    """ISO text of the current UTC time, without offset."""
    return datetime.now(timezone.utc).replace(tzinfo=None).isoformat()


def silver_sites(raw_sites: DataFrame, at: str | None = None, categories=rules.SITE_CATEGORIES) -> DataFrame:
    """Clean the site master (see module docstring)."""
    at = at or utc_stamp()
    return (
        raw_sites.transform(clean.dedup_keep_first, ["site_id"], "src_line")
        .transform(clean.normalize_text, {
            "site_name": "strip", "city": "title", "region": "title", "site_category": "lower",
        })
        .transform(clean.domain_to_unknown, "site_category", categories)
        .transform(clean.load_stamp, at)
        .select(*SILVER_SITES.fieldNames())
    )


def silver_devices(
    raw_devices: DataFrame,
    at: str | None = None,
    types=rules.DEVICE_TYPES,
    statuses=rules.DEVICE_STATUSES,
) -> DataFrame:
    """Clean the device register (see module docstring)."""
    at = at or utc_stamp()
    return (
        raw_devices.transform(clean.dedup_keep_last, ["device_id"], "src_line")
        .transform(clean.normalize_text, {
            "device_type": "lower", "firmware_version": "strip", "status": "lower",
        })
        .transform(clean.domain_to_unknown, "device_type", types)
        .transform(clean.domain_to_unknown, "status", statuses)
        .transform(clean.parse_date, "install_date")
        .transform(clean.load_stamp, at)
        .select(*SILVER_DEVICES.fieldNames())
    )


def deduplicated_readings(raw_events: DataFrame, by_device_day: bool = False) -> DataFrame:
    """Step 1: NaN as null, then one row per distinct nine-column reading.

    ``by_device_day`` keeps the readings of a device and day together, in the
    same single shuffle.  For tables that are written: sums per day, site and
    device then shrink to one row each before they are shuffled."""
    rows = raw_events.transform(clean.nan_as_null, READING_DOUBLES)
    if not by_device_day:
        return rows.transform(clean.dedup_exact, READING_COLUMNS)
    dealt = rows.select(*READING_COLUMNS, F.substring("event_ts", 1, 10).alias("_day")).repartition("device_id", "_day")
    return dealt.transform(clean.dedup_exact, [*READING_COLUMNS, "_day"]).drop("_day")


def valid_readings(raw_events: DataFrame, by_device_day: bool = False) -> DataFrame:
    """Steps 1-2: deduplicated readings with a valid, parsed event time."""
    return deduplicated_readings(raw_events, by_device_day).transform(clean.parse_ts_drop_invalid, "event_ts")


def arrived_readings(raw_events: DataFrame) -> DataFrame:
    """Valid readings with normalised alerts and ``received_at``, when the
    first of their equal raw rows arrived."""
    first = raw_events.transform(clean.nan_as_null, READING_DOUBLES).groupBy(*READING_COLUMNS).agg(
        F.min("received_at").alias("received_at")
    )
    return first.transform(clean.parse_ts_drop_invalid, "event_ts").transform(normalize_alerts)


def normalize_alerts(events: DataFrame, allowed=rules.ALERT_TYPES) -> DataFrame:
    """Step 3: alert_type stripped, lower-cased and checked; the flag stays."""
    return events.transform(clean.normalize_text, {"alert_type": "lower"}).transform(
        clean.domain_to_null, "alert_type", allowed
    )


def finish_readings(events: DataFrame, silver_devices_df: DataFrame, few_inactive: bool = False) -> DataFrame:
    """Steps 5-8: signal range, temperature clamp, date parts, inactive flag."""
    lo, hi = rules.SIGNAL_RANGE
    tlo, thi = rules.TEMPERATURE_RANGE
    return (
        events.transform(clean.range_null_and_flag, "signal_strength", lo, hi, "signal_strength_is_invalid")
        .transform(clean.clip_range, "temperature_c", tlo, thi)
        .transform(clean.derive_date_parts, "event_ts")
        .transform(joins.flag_inactive_devices, silver_devices_df, few=few_inactive)
    )


def fill_batteries(events: DataFrame) -> DataFrame:
    """Step 4: missing levels at their site's median.  Levels come in tenths of
    a percent, so a site has about a thousand different ones."""
    return clean.impute_group_median(events, "battery_pct", "site_id", "battery_pct_is_null", few_values=True)


def silver_events(
    raw_events: DataFrame,
    silver_devices_df: DataFrame,
    at: str | None = None,
    impute=None,
    by_device_day: bool = False,
    few_inactive: bool = False,
) -> DataFrame:
    """Clean the event feed (see module docstring).

    ``impute`` replaces the exact two-stage median fill (step 4), e.g. with
    the approximate one; it takes and returns the event frame.  For
    ``by_device_day`` see ``deduplicated_readings``, for ``few_inactive``
    ``joins.flag_inactive_devices``.
    """
    at = at or utc_stamp()
    out = (
        valid_readings(raw_events, by_device_day)
        .transform(normalize_alerts)
        .transform(impute or fill_batteries)
        .transform(finish_readings, silver_devices_df, few_inactive)
        .transform(clean.load_stamp, at)
    )
    return out.select(*SILVER_EVENT_COLUMNS)


def silver_events_unfilled(raw_events: DataFrame, silver_devices_df: DataFrame) -> DataFrame:
    """Event cleaning without the median fill: the battery keeps its received
    value (``battery_pct_is_null`` still marks nulls) and there is no load
    stamp.  Streaming jobs use this, as a median over an unbounded stream
    would rewrite earlier rows."""
    out = (
        valid_readings(raw_events)
        .transform(normalize_alerts)
        .withColumn("battery_pct_is_null", F.col("battery_pct").isNull())
        .transform(finish_readings, silver_devices_df)
    )
    return out.select(*[c for c in SILVER_EVENT_COLUMNS if c != LOAD_STAMP])


def silver_audit(raw_sites: DataFrame, raw_devices: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Rows in, duplicates removed and rows out per cleaned table.

    For events also the rows dropped for bad times and the values repaired
    (imputed batteries, nulled signals), so that
    rows_in = duplicates_removed + bad_timestamps + rows_out.  The event
    figures all come from one grouping of the feed on the nine reading
    columns: each group is one deduplicated reading, its size the copies,
    and the time, battery and signal checks are conditional counts over the
    groups, exactly as the cleaning applies them."""
    def dim_row(name: str, raw: DataFrame, key: str) -> DataFrame:
        # countDistinct skips null keys; a null key is one group of its own.
        groups = F.countDistinct(F.col(key)) + F.coalesce(F.max(F.col(key).isNull().cast("int")), F.lit(0))
        return raw.agg(F.count(F.lit(1)).alias("rows_in"), groups.alias("_out")).select(
            F.lit(name).alias("table_name"), "rows_in",
            (F.col("rows_in") - F.col("_out")).alias("duplicates_removed"),
            F.col("_out").alias("rows_out"),
            F.lit(None).cast("long").alias("bad_timestamps"),
            F.lit(None).cast("long").alias("imputed_batteries"),
            F.lit(None).cast("long").alias("invalid_signals"),
        )

    lo, hi = rules.SIGNAL_RANGE
    groups = (
        raw_events.transform(clean.nan_as_null, READING_DOUBLES)
        .groupBy(*READING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_k"))
    )
    valid = parse_strict_ts("event_ts").isNotNull()
    signal_ok = F.coalesce(F.col("signal_strength").between(lo, hi), F.lit(False))
    ev = groups.agg(
        F.coalesce(F.sum("_k"), F.lit(0)).cast("long").alias("rows_in"),
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(~valid).alias("bad_timestamps"),
        F.count_if(valid & F.col("battery_pct").isNull()).alias("imputed_batteries"),
        F.count_if(valid & ~signal_ok).alias("invalid_signals"),
    ).select(
        F.lit("sensor_events").alias("table_name"), "rows_in",
        (F.col("rows_in") - F.col("_distinct")).alias("duplicates_removed"),
        (F.col("_distinct") - F.col("bad_timestamps")).alias("rows_out"),
        "bad_timestamps", "imputed_batteries", "invalid_signals",
    )
    return dim_row("site_master", raw_sites, "site_id").unionByName(
        dim_row("devices", raw_devices, "device_id")).unionByName(ev)


# -- reference SQL ------------------------------------------------------------
# The same cleaning written as DuckDB SQL over the raw tables registered as
# views (site_master, devices, sensor_events).  Tests compare the DataFrame
# jobs against it; gold and dashboard SQL build on these CTEs.

_WS = r"[\s\p{Z}\x{85}]"


def _sql_strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _sql_title(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '\\p{{L}}+|\\P{{L}}+'), "
        "lambda p: CASE WHEN regexp_matches(p, '^\\p{L}') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '')"
    )


def sql_ts(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?') "
        f"THEN coalesce(try_strptime({x}, '%Y-%m-%d %H:%M:%S'), try_strptime({x}, '%Y-%m-%d')) END"
    )


def _sql_in(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def sql_domain(x: str, allowed, other: str) -> str:
    low = f"lower({_sql_strip(x)})"
    return f"CASE WHEN {low} IN ({_sql_in(allowed)}) THEN {low} ELSE {other} END"


SILVER_TABLES_SQL = f"""
WITH silver_sites AS (
    SELECT site_id,
           {_sql_strip('site_name')} AS site_name,
           {_sql_title(_sql_strip('city'))} AS city,
           {_sql_title(_sql_strip('region'))} AS region,
           {sql_domain('site_category', rules.SITE_CATEGORIES, "'unknown'")} AS site_category
    FROM site_master
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY src_line) = 1
),
silver_devices AS (
    SELECT device_id, site_id,
           {sql_domain('device_type', rules.DEVICE_TYPES, "'unknown'")} AS device_type,
           strftime({sql_ts('install_date')}, '%Y-%m-%d') AS install_date,
           {_sql_strip('firmware_version')} AS firmware_version,
           {sql_domain('status', rules.DEVICE_STATUSES, "'unknown'")} AS status
    FROM devices
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY src_line DESC) = 1
),
ev_distinct AS (
    SELECT DISTINCT event_id, event_ts, device_id, site_id,
           CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
           CASE WHEN isnan(battery_pct) THEN NULL ELSE battery_pct END AS battery_pct,
           CASE WHEN isnan(signal_strength) THEN NULL ELSE signal_strength END AS signal_strength,
           alert_flag, alert_type
    FROM sensor_events
),
ev_valid AS (
    SELECT * REPLACE ({sql_ts('event_ts')} AS event_ts,
                      {sql_domain('alert_type', rules.ALERT_TYPES, 'NULL')} AS alert_type)
    FROM ev_distinct
    WHERE ({sql_ts('event_ts')}) IS NOT NULL
),
ev_site_median AS (
    SELECT site_id, median(battery_pct) AS m
    FROM ev_valid WHERE site_id IS NOT NULL AND battery_pct IS NOT NULL GROUP BY site_id
),
ev_site_filled AS (
    SELECT e.*, e.battery_pct IS NULL AS battery_pct_is_null, coalesce(e.battery_pct, s.m) AS b1
    FROM ev_valid e LEFT JOIN ev_site_median s ON e.site_id = s.site_id
),
ev_filled AS (
    SELECT * EXCLUDE (b1) REPLACE (coalesce(b1, (SELECT median(b1) FROM ev_site_filled)) AS battery_pct)
    FROM ev_site_filled
),
silver_sensor_events AS (
    SELECT event_id, event_ts, device_id, site_id,
           CASE WHEN temperature_c < -50 THEN -50.0 WHEN temperature_c > 100 THEN 100.0
                ELSE temperature_c END AS temperature_c,
           battery_pct,
           CASE WHEN signal_strength BETWEEN -120 AND -20 THEN signal_strength END AS signal_strength,
           alert_flag, alert_type, battery_pct_is_null,
           NOT coalesce(signal_strength BETWEEN -120 AND -20, false) AS signal_strength_is_invalid,
           strftime(event_ts, '%Y-%m-%d') AS event_date,
           CAST(hour(event_ts) AS INTEGER) AS event_hour,
           coalesce(device_id IN (SELECT device_id FROM silver_devices WHERE status <> 'active'), false)
               AS device_is_inactive
    FROM ev_filled
)
"""

SILVER_SITES_SQL = SILVER_TABLES_SQL + "SELECT * FROM silver_sites"
SILVER_DEVICES_SQL = SILVER_TABLES_SQL + "SELECT * FROM silver_devices"
SILVER_SENSOR_EVENTS_SQL = SILVER_TABLES_SQL + "SELECT * FROM silver_sensor_events"

SILVER_AUDIT_SQL = SILVER_TABLES_SQL + f""",
ev_all AS (SELECT DISTINCT event_id, event_ts, device_id, site_id,
                  CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END,
                  CASE WHEN isnan(battery_pct) THEN NULL ELSE battery_pct END,
                  CASE WHEN isnan(signal_strength) THEN NULL ELSE signal_strength END,
                  alert_flag, alert_type FROM sensor_events)
SELECT 'site_master' AS table_name, (SELECT count(*) FROM site_master) AS rows_in,
       (SELECT count(*) FROM site_master) - (SELECT count(*) FROM silver_sites) AS duplicates_removed,
       (SELECT count(*) FROM silver_sites) AS rows_out, CAST(NULL AS BIGINT) AS bad_timestamps,
       CAST(NULL AS BIGINT) AS imputed_batteries, CAST(NULL AS BIGINT) AS invalid_signals
UNION ALL
SELECT 'devices', (SELECT count(*) FROM devices),
       (SELECT count(*) FROM devices) - (SELECT count(*) FROM silver_devices),
       (SELECT count(*) FROM silver_devices), NULL, NULL, NULL
UNION ALL
SELECT 'sensor_events', (SELECT count(*) FROM sensor_events),
       (SELECT count(*) FROM sensor_events) - (SELECT count(*) FROM ev_all),
       (SELECT count(*) FROM silver_sensor_events),
       (SELECT count(*) FROM ev_all) - (SELECT count(*) FROM silver_sensor_events),
       (SELECT count(*) FROM silver_sensor_events WHERE battery_pct_is_null),
       (SELECT count(*) FROM silver_sensor_events WHERE signal_strength_is_invalid)
"""
