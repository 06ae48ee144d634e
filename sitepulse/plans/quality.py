"""Data-quality reports on the raw and silver tables.

Every report is one or two aggregates.  Where a report has to emit rows per
duplicate (the reject quarantine), it expands counts in bounded chunks
instead of gathering a group of copies in one task, since one group of
identical rows may hold a large share of the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from sitepulse import rules
from sitepulse.functions import parse_strict_ts
from sitepulse.operators import clean, joins
from sitepulse.plans.gold import GOLD_TABLES_SQL
from sitepulse.plans.silver import SILVER_TABLES_SQL, sql_ts
from sitepulse.schemas import READING_COLUMNS, READING_DOUBLES, SILVER_EVENT_COLUMNS, LOAD_STAMP


def raw_quality_profile(raw_events: DataFrame, raw_devices: DataFrame) -> DataFrame:
    """Before cleaning: rows from non-active devices, missing batteries,
    sentinel signals, repeated rows and alert rows, over every raw row."""
    non_active = joins.non_active_ids(raw_devices).withColumn("_non_active", F.lit(True))
    distinct_rows = (
        raw_events.transform(clean.nan_as_null, READING_DOUBLES).select(*READING_COLUMNS).distinct()
        .agg(F.count(F.lit(1))).scalar()
    )
    b, s = F.col("battery_pct"), F.col("signal_strength")
    per_device = raw_events.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(b.isNull() | F.isnan(b)).alias("missing_battery"),
        F.count_if(s.isin(list(rules.SIGNAL_SENTINELS))).alias("sentinel_signals"),
        F.count_if(F.col("alert_flag")).alias("alert_rows"),
    )

    def total(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("long")

    return per_device.join(non_active, "device_id", "left").agg(
        total(F.col("rows")).alias("total_rows"),
        total(F.when(F.col("_non_active"), F.col("rows"))).alias("events_from_non_active"),
        total(F.col("missing_battery")).alias("missing_battery"),
        total(F.col("sentinel_signals")).alias("sentinel_signals"),
        (total(F.col("rows")) - distinct_rows).alias("duplicate_rows"),
        total(F.col("alert_rows")).alias("alert_rows"),
    )


def raw_events_from_non_active(raw_events: DataFrame, raw_devices: DataFrame) -> DataFrame:
    """Every raw event (repeats included) whose device has a register line
    with a status other than exactly 'active'."""
    return joins.events_from_non_active(raw_events, raw_devices)


def replicate(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Emit each row ``count_col`` times.

    Counts are split into chunks of at most ``chunk`` copies first and the
    chunks are spread over partitions, so no single task builds more than
    ``chunk`` rows from one input row."""
    n = F.col(count_col)
    chunks = df.where(n > 0).select(
        "*", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / F.lit(chunk)).cast("long"))).alias("_chunk")
    )
    sized = chunks.withColumn("_size", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * F.lit(chunk)))
    spread = sized.repartition(F.col("_chunk"), *[F.col(c) for c in df.columns if c != count_col])
    return spread.select(*[c for c in df.columns if c != count_col], F.explode(F.sequence(F.lit(1), F.col("_size"))).alias("_i")).drop("_i")


def event_rejects(raw_events: DataFrame) -> DataFrame:
    """Raw rows that event cleaning drops, with the reason.

    In each group of k rows equal in the nine reading columns one row goes
    on and k-1 are 'duplicate'; the one that goes on is 'bad_timestamp' when
    its time fails the time rule.  The time check is an aggregate output, so
    both kinds of reject come from one grouping of the feed."""
    groups = (
        raw_events.transform(clean.nan_as_null, READING_DOUBLES)
        .groupBy(*READING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_k"), F.max(parse_strict_ts("event_ts").isNull()).alias("_bad"))
    )
    dups = replicate(groups.drop("_bad").withColumn("_k", F.col("_k") - 1), "_k").withColumn(
        "reject_reason", F.lit("duplicate"))
    bad = groups.where(F.col("_bad")).drop("_k", "_bad").withColumn("reject_reason", F.lit("bad_timestamp"))
    return dups.unionByName(bad).select(*READING_COLUMNS, "reject_reason")


def orphan_references(events: DataFrame, sites: DataFrame, devices: DataFrame) -> DataFrame:
    """Site and device ids used by clean events but missing from the silver
    site and device tables, with the number of events carrying each.

    Both counts roll up one (site_id, device_id) pre-aggregate; null ids are
    dropped through aggregate outputs rather than filters on the grouping
    keys, which the optimizer would push into the cleaning of each branch."""
    pre = events.groupBy("site_id", "device_id").agg(F.count(F.lit(1)).alias("_n"))

    def counts(key: str) -> DataFrame:
        return pre.groupBy(key).agg(F.sum("_n").alias("event_count"),
                                    F.max(F.col(key).isNotNull()).alias("_keyed"))

    s = counts("site_id").join(sites.select("site_id"), "site_id", "left_anti").where(F.col("_keyed")).select(
        F.lit("site").alias("ref_kind"), F.col("site_id").alias("ref_value"), "event_count")
    d = counts("device_id").join(devices.select("device_id"), "device_id", "left_anti").where(F.col("_keyed")).select(
        F.lit("device").alias("ref_kind"), F.col("device_id").alias("ref_value"), "event_count")
    return s.unionByName(d)


def device_site_mismatch(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Devices whose events carry a site other than the registered one."""
    per_pair = events.where(F.col("site_id").isNotNull() & F.col("device_id").isNotNull()).groupBy(
        "device_id", F.col("site_id").alias("event_site_id")
    ).agg(F.count(F.lit(1)).alias("event_count"))
    reg = devices.where(F.col("site_id").isNotNull()).select("device_id", F.col("site_id").alias("device_site_id"))
    out = per_pair.join(reg, "device_id").where(F.col("event_site_id") != F.col("device_site_id"))
    return out.select("device_id", "event_site_id", "device_site_id", "event_count")


def conflicting_event_ids(events: DataFrame) -> DataFrame:
    """Event ids on more than one clean row: one reading id delivered with
    different content."""
    agg = events.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("event_ts").alias("min_event_ts"),
        F.max("event_ts").alias("max_event_ts"),
    )
    return agg.where(F.col("versions") > 1)


def silver_column_profile(events: DataFrame) -> DataFrame:
    """Per column of the clean events table: rows, nulls and, for boolean
    columns, trues; one pass computing every count at once."""
    cols = [c for c in SILVER_EVENT_COLUMNS if c != LOAD_STAMP and c in events.columns]
    types = dict(events.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        if types[c] == "boolean":
            aggs.append(F.count_if(F.col(c)).alias(f"t_{c}"))
    wide = events.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_rows").alias("row_count"),
            F.col(f"n_{c}").alias("null_count"),
            (F.col(f"t_{c}") if types[c] == "boolean" else F.lit(None).cast("long")).alias("true_count"),
        )
        for c in cols
    ])
    return wide.select(F.explode(entries).alias("e")).select("e.*")


def dimension_duplicates_report(raw_sites: DataFrame, raw_devices: DataFrame) -> DataFrame:
    """Site and device ids on more than one register line: how many lines,
    which line the silver tables keep and how many distinct versions."""
    def report(df: DataFrame, table: str, key: str, keep_first: bool) -> DataFrame:
        payload = [c for c in df.columns if c != "src_line"]
        agg = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("lines"),
            (F.min if keep_first else F.max)("src_line").alias("kept_line"),
            F.countDistinct(F.struct(*payload)).alias("distinct_versions"),
        )
        return agg.where(F.col("lines") > 1).select(
            F.lit(table).alias("table_name"), F.col(key).alias("key_value"), "lines", "kept_line",
            "distinct_versions",
        )

    return report(raw_sites, "site_master", "site_id", True).unionByName(
        report(raw_devices, "devices", "device_id", False)
    )


def landing_file_audit(raw_events: DataFrame) -> DataFrame:
    """Per landed file: rows, rows with unusable times, arrival window and
    distinct devices."""
    return raw_events.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(parse_strict_ts("event_ts").isNull()).alias("bad_timestamps"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.countDistinct("device_id").alias("devices"),
    )


def late_arrivals(raw_events: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per (event date, site): rows, rows landing more than
    ``late_after_seconds`` after their reading time, and the worst delay."""
    ts = parse_strict_ts("event_ts")
    timed = raw_events.select("site_id", "received_at", ts.alias("_ts")).where(F.col("_ts").isNotNull())
    delay = F.timestamp_diff("MICROSECOND", F.col("_ts"), F.col("received_at")) / F.lit(1_000_000.0)
    return timed.withColumn("_delay", delay).groupBy(F.to_date("_ts").alias("event_date"), "site_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("_delay") > late_after_seconds).alias("late_rows"),
        F.max("_delay").alias("max_delay_seconds"),
    )


SILVER_RULES = (
    "event_id_unique", "site_listed", "device_listed", "device_site", "battery_range", "flag_and_type", "after_install",
)


def rule_findings(events: DataFrame, sites: DataFrame, devices: DataFrame) -> DataFrame:
    """Clean events that break a rule of the data model, with ``broken_rules``.

    An event id may stand once, sites and devices must be listed and belong
    together, batteries lie in 0 to 100, flag and alert type go together, and no
    reading is older than its device's installation."""
    repeated = events.groupBy("event_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(
        F.col("event_id").alias("_repeated"))
    listed = devices.select(
        F.col("device_id").alias("_device"), F.col("site_id").alias("_device_site"), F.col("install_date").alias("_installed"))
    joined = (
        events.join(repeated, F.col("event_id").eqNullSafe(F.col("_repeated")), "left")
        .join(sites.select(F.col("site_id").alias("_site")), F.col("site_id") == F.col("_site"), "left")
        .join(listed, F.col("device_id") == F.col("_device"), "left")
    )
    battery = F.col("battery_pct")
    broken = {
        "event_id_unique": F.col("_repeated").isNotNull(),
        "site_listed": F.col("_site").isNull(),
        "device_listed": F.col("_device").isNull(),
        "device_site": F.col("site_id") != F.col("_device_site"),
        "battery_range": battery.isNull() | ~battery.between(0, 100),
        "flag_and_type": F.coalesce("alert_flag", F.lit(False)) != F.col("alert_type").isNotNull(),
        "after_install": F.col("event_date") < F.col("_installed"),
    }
    names = F.array_compact(F.array(*[F.when(broken[rule], F.lit(rule)) for rule in SILVER_RULES]))
    return joined.select(*events.columns, names.alias("broken_rules")).where(F.size("broken_rules") > 0)


def rule_summary(findings: DataFrame, rows_checked: int) -> DataFrame:
    """Per rule: events checked, events that break it, and whether none does."""
    spark = findings.sparkSession
    rules_df = spark.createDataFrame([(r, rows_checked) for r in SILVER_RULES], "rule string, rows_checked bigint")
    counts = findings.select(F.explode("broken_rules").alias("rule")).groupBy("rule").agg(F.count(F.lit(1)).alias("_n"))
    violations = F.coalesce("_n", F.lit(0))
    return rules_df.join(counts, "rule", "left").select(
        "rule", "rows_checked", violations.alias("violations"), (violations == 0).alias("passed"))


# -- reference SQL ------------------------------------------------------------

_NAN = (
    "event_id, event_ts, device_id, site_id, "
    "CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c, "
    "CASE WHEN isnan(battery_pct) THEN NULL ELSE battery_pct END AS battery_pct, "
    "CASE WHEN isnan(signal_strength) THEN NULL ELSE signal_strength END AS signal_strength, "
    "alert_flag, alert_type"
)

RAW_QUALITY_PROFILE_SQL = f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE device_id IN (SELECT device_id FROM devices WHERE status IS DISTINCT FROM 'active'))
           AS events_from_non_active,
       count(*) FILTER (WHERE battery_pct IS NULL OR isnan(battery_pct)) AS missing_battery,
       count(*) FILTER (WHERE signal_strength IN (999, -999, 0)) AS sentinel_signals,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_NAN} FROM sensor_events)) AS duplicate_rows,
       count(*) FILTER (WHERE coalesce(alert_flag, false)) AS alert_rows
FROM sensor_events
"""

RAW_EVENTS_FROM_NON_ACTIVE_SQL = """
SELECT * FROM sensor_events
WHERE device_id IN (SELECT device_id FROM devices WHERE status IS DISTINCT FROM 'active')
"""

EVENT_REJECTS_SQL = f"""
WITH n AS (SELECT {_NAN} FROM sensor_events),
g AS (SELECT *, count(*) AS k FROM n GROUP BY ALL)
SELECT event_id, event_ts, device_id, site_id, temperature_c, battery_pct, signal_strength, alert_flag,
       alert_type, 'duplicate' AS reject_reason
FROM (SELECT *, unnest(range(k - 1)) AS i FROM g WHERE k > 1)
UNION ALL
SELECT event_id, event_ts, device_id, site_id, temperature_c, battery_pct, signal_strength, alert_flag,
       alert_type, 'bad_timestamp'
FROM g WHERE ({sql_ts('event_ts')}) IS NULL
"""

ORPHAN_REFERENCES_SQL = GOLD_TABLES_SQL + """
SELECT 'site' AS ref_kind, site_id AS ref_value, count(*) AS event_count FROM silver_sensor_events
WHERE site_id IS NOT NULL AND site_id NOT IN (SELECT site_id FROM silver_sites) GROUP BY site_id
UNION ALL
SELECT 'device', device_id, count(*) FROM silver_sensor_events
WHERE device_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM silver_devices) GROUP BY device_id
"""

DEVICE_SITE_MISMATCH_SQL = GOLD_TABLES_SQL + """
SELECT e.device_id, e.site_id AS event_site_id, d.site_id AS device_site_id, count(*) AS event_count
FROM silver_sensor_events e JOIN silver_devices d ON e.device_id = d.device_id
WHERE d.site_id IS NOT NULL AND e.site_id IS NOT NULL AND e.site_id <> d.site_id
GROUP BY ALL
"""

CONFLICTING_EVENT_IDS_SQL = GOLD_TABLES_SQL + """
SELECT event_id, count(*) AS versions, min(event_ts) AS min_event_ts, max(event_ts) AS max_event_ts
FROM silver_sensor_events GROUP BY event_id HAVING count(*) > 1
"""

DIMENSION_DUPLICATES_REPORT_SQL = """
SELECT 'site_master' AS table_name, site_id AS key_value, count(*) AS lines, min(src_line) AS kept_line,
       count(DISTINCT (site_id, site_name, city, region, site_category)) AS distinct_versions
FROM site_master GROUP BY site_id HAVING count(*) > 1
UNION ALL
SELECT 'devices', device_id, count(*), max(src_line),
       count(DISTINCT (device_id, site_id, device_type, install_date, firmware_version, status))
FROM devices GROUP BY device_id HAVING count(*) > 1
"""

LANDING_FILE_AUDIT_SQL = f"""
SELECT src_file, count(*) AS row_count, count(*) FILTER (WHERE ({sql_ts('event_ts')}) IS NULL) AS bad_timestamps,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(DISTINCT device_id) AS devices
FROM sensor_events GROUP BY src_file
"""

LATE_ARRIVALS_SQL = f"""
WITH t AS (SELECT site_id, received_at, {sql_ts('event_ts')} AS ts FROM sensor_events)
SELECT CAST(ts AS DATE) AS event_date, site_id, count(*) AS row_count,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1000000.0 > 3600) AS late_rows,
       max((epoch_us(received_at) - epoch_us(ts)) / 1000000.0) AS max_delay_seconds
FROM t WHERE ts IS NOT NULL GROUP BY ALL
"""

SILVER_COLUMN_PROFILE_SQL = SILVER_TABLES_SQL + ", p AS (SELECT * FROM silver_sensor_events)\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    + (f"count(*) FILTER (WHERE {c})" if c in (
        "alert_flag", "battery_pct_is_null", "signal_strength_is_invalid", "device_is_inactive") else
       "CAST(NULL AS BIGINT)")
    + " AS true_count FROM p"
    for c in SILVER_EVENT_COLUMNS if c != LOAD_STAMP
)

SILVER_RULE_CHECKS_SQL = GOLD_TABLES_SQL + """
, checked AS (
    SELECT count(*) OVER (PARTITION BY e.event_id) > 1 AS event_id_unique, s.site_id IS NULL AS site_listed,
           d.device_id IS NULL AS device_listed, coalesce(e.site_id <> d.site_id, false) AS device_site,
           coalesce(battery_pct NOT BETWEEN 0 AND 100, true) AS battery_range,
           coalesce(alert_flag, false) <> (alert_type IS NOT NULL) AS flag_and_type,
           coalesce(event_date < install_date, false) AS after_install
    FROM silver_sensor_events e LEFT JOIN silver_sites s ON e.site_id = s.site_id
    LEFT JOIN silver_devices d ON e.device_id = d.device_id
)
""" + " UNION ALL ".join(
    f"SELECT '{r}' AS rule, count(*) AS rows_checked, count(*) FILTER (WHERE {r}) AS violations, "
    f"count(*) FILTER (WHERE {r}) = 0 AS passed FROM checked"
    for r in SILVER_RULES
)
