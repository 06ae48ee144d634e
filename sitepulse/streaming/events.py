"""Structured Streaming over the landed event feed.

The feed lands in windows of arrival time and is read with the file source.  A
micro-batch takes all files that have landed since the last one, so it holds
whole windows, and every row in it arrived after those of earlier ones.  Each is
folded in ``foreachBatch`` into epoch-keyed state tables:

- ``accepted``: first arrivals of readings not seen before (equal in the nine
  reading columns), with their ``received_at`` and landed file, valid time
  only.  A copy arriving later, in the same or any later batch, adds nothing.
- ``hourly_parts``: additive (hour, site_id) sums of rows that landed in
  time, i.e. at most two hours after the end of their reading hour.
- ``device_parts``: per-device event and alert counts and latest times.
- ``clock``: the greatest ``received_at`` seen, the stream's arrival clock.

and appended to the output tables, whose rows are never changed:

- ``silver_events``: the epoch's new readings, cleaned and checked against the
  device register as it is then.
- ``late_rows``: those that landed too late for their hour, as received.
- ``alert_feed``: the alerts among them, with the name of their site.
- ``hourly_health``: (hour, site) rows emitted once, as soon as the arrival
  clock has passed the hour's end plus two hours, so no in-time row can
  still come.  Hours still open when a run ends are left to a later one.

Writes of an epoch replace that epoch's partitions and the epoch is
committed last, so a replayed epoch (after a stop, from the checkpoint)
changes nothing and an unfinished one is invisible until redone.  Progress
is checkpointed by Structured Streaming in the shared workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sitepulse import rules
from sitepulse.functions import mean_from_sums, parse_strict_ts, scaled_long
from sitepulse.operators import clean, joins
from sitepulse.plans import silver
from sitepulse.plans.gold import hour_of, sql_mean_half_up
from sitepulse.plans.silver import SILVER_TABLES_SQL, sql_domain, sql_ts
from sitepulse.plans.incremental import BatchLedger, write_batch, reading_day
from sitepulse.sources import landing, sinks
from sitepulse.schemas import LOAD_STAMP, RAW_SENSOR_EVENTS, READING_COLUMNS, READING_DOUBLES, SILVER_EVENT_COLUMNS

# Rows count for their hour when they land at most this long after it ends.
LATENESS_SECONDS = 2 * 3600


def first_arrivals(raw: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Distinct readings of a batch with the time and file of their first
    arrival and a parsed time ``_ts``; rows with an invalid time are gone, and
    so are readings that ``seen`` holds.

    Both are grouped together, so the rows are shuffled once and not joined."""
    columns = [*READING_COLUMNS, "received_at", "src_file"]
    x = raw.transform(clean.nan_as_null, READING_DOUBLES).select(*columns, F.lit(False).alias("_seen"))
    if seen is not None:
        x = x.unionByName(seen.select(*columns, F.lit(True).alias("_seen")))
    g = x.groupBy(*READING_COLUMNS).agg(
        F.min_by(F.struct("received_at", "src_file"), F.col("received_at")).alias("_first"),
        F.max("_seen").alias("_seen"))
    out = g.where(~F.col("_seen")).select(*READING_COLUMNS, "_first.received_at", "_first.src_file")
    return out.withColumn("_ts", parse_strict_ts("event_ts")).where(F.col("_ts").isNotNull())


def _late(rows: DataFrame):
    deadline = F.timestamp_add("SECOND", F.lit(3600 + LATENESS_SECONDS), hour_of("_ts"))
    return F.col("received_at") > deadline


def _cleaned(rows: DataFrame) -> DataFrame:
    """Cleaning applied to accepted rows: alert type normalised, signal
    nulled outside its range, temperature clamped; battery as received."""
    lo, hi = rules.SIGNAL_RANGE
    tlo, thi = rules.TEMPERATURE_RANGE
    return (
        rows.transform(silver.normalize_alerts)
        .transform(clean.range_null_and_flag, "signal_strength", lo, hi, "signal_strength_is_invalid")
        .transform(clean.clip_range, "temperature_c", tlo, thi)
    )


def _dated(raw: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    return first_arrivals(raw, seen).withColumn("_day", reading_day("_ts"))


def _accepted_on_days_of(ledger: BatchLedger, ids: list[int], batch: DataFrame) -> DataFrame:
    """Accepted readings of the days that occur in a batch; a copy has the day of its original."""
    days = batch.select(parse_strict_ts("event_ts").alias("_ts")).select(reading_day("_ts").alias("_day")).distinct()
    return _accepted(ledger, ids).where(F.col("_day").isin([r._day for r in days.collect() if r._day]))


def _accepted(ledger: BatchLedger, ids: list[int] | None = None) -> DataFrame:
    """Accepted readings of the given (by default all committed) epochs, with their day."""
    nothing = ledger.spark.createDataFrame([], RAW_SENSOR_EVENTS)
    return ledger.read("accepted", ids, _dated(nothing).schema)


def _silver_rows(accepted: DataFrame, devices: DataFrame) -> DataFrame:
    """Accepted readings as silver events, battery as received."""
    rows = _cleaned(accepted).withColumns({"event_ts": F.col("_ts"), "battery_pct_is_null": F.col("battery_pct").isNull()})
    out = rows.transform(clean.derive_date_parts, "event_ts").transform(
        joins.flag_inactive_devices, devices, few=joins.few_non_active(devices))
    return out.select(*[c for c in SILVER_EVENT_COLUMNS if c != LOAD_STAMP])


def _alert_rows(accepted: DataFrame, sites: DataFrame) -> DataFrame:
    """Alerts among accepted readings, with the name of their site."""
    rows = accepted.transform(clean.filter_alerts).transform(silver.normalize_alerts)
    return rows.join(sites.select("site_id", "site_name"), "site_id", "left").select(
        "event_id", F.col("_ts").alias("event_ts"), "device_id", "site_id", "site_name", "alert_type", "received_at")


def fold_stream_batch(ledger: BatchLedger, batch: DataFrame, epoch: int, devices: DataFrame, sites: DataFrame) -> None:
    """Fold one micro-batch of raw rows into the state tables, append to the
    output tables, then commit the epoch."""
    ids = ledger.committed()
    if epoch in ids:
        return
    new = _dated(batch, _accepted_on_days_of(ledger, ids, batch) if ids else None)
    write_batch(new, ledger.path("accepted"), epoch, by=("_day",))
    delta = _accepted(ledger, [epoch]).drop("_day")
    write_batch(_silver_rows(delta, devices), ledger.path("silver_events"), epoch)
    write_batch(_alert_rows(delta, sites), ledger.path("alert_feed"), epoch)
    write_batch(delta.where(_late(delta)).select(*RAW_SENSOR_EVENTS.fieldNames()), ledger.path("late_rows"), epoch)
    in_time = _cleaned(delta.where(~_late(delta)))
    write_batch(
        in_time.groupBy(hour_of("_ts").alias("hour"), "site_id").agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.coalesce(F.col("alert_flag"), F.lit(False))).alias("alerts"),
            F.sum(scaled_long("temperature_c")).alias("tmp_s"), F.count("temperature_c").alias("tmp_n"),
            F.sum(scaled_long("battery_pct")).alias("bat_s"), F.count("battery_pct").alias("bat_n"),
            F.sum(scaled_long("signal_strength")).alias("sig_s"), F.count("signal_strength").alias("sig_n"),
        ),
        ledger.path("hourly_parts"), epoch,
    )
    write_batch(
        delta.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.coalesce(F.col("alert_flag"), F.lit(False))).alias("alerts"),
            F.max("_ts").alias("last_event_ts"),
            F.max("received_at").alias("last_received_at"),
        ),
        ledger.path("device_parts"), epoch,
    )
    write_batch(batch.agg(F.max("received_at").alias("clock")), ledger.path("clock"), epoch)
    clock = arrival_clock(ledger, ids + [epoch])
    final = F.timestamp_add("SECOND", F.lit(3600 + LATENESS_SECONDS), F.col("hour")) < F.lit(clock).cast("timestamp_ntz")
    write_batch(_open_hours(ledger, ids, include=epoch).where(final), ledger.path("hourly_health"), epoch)
    # The keyed table of running totals is replaced before the commit: after a
    # stop in between, the epoch is replayed and gives the same totals.
    sinks.replace_parquet(device_alert_totals(ledger, ids + [epoch]), ledger.path("device_alert_counts"))
    ledger.commit(epoch, delta.count())


def arrival_clock(ledger: BatchLedger, ids: list[int]) -> str | None:
    """The greatest ``received_at`` of the given epochs, as text free of time zones."""
    return _parts(ledger, "clock", ids).agg(F.max("clock").cast("string")).first()[0] if ids else None


def _parts(ledger: BatchLedger, name: str, ids: list[int], include: int | None = None) -> DataFrame:
    wanted = ids + ([include] if include is not None else [])
    return ledger.spark.read.parquet(ledger.path(name)).where(F.col("batch").isin(wanted)).drop("batch")


def _open_hours(ledger: BatchLedger, ids: list[int], include: int | None = None) -> DataFrame:
    """Health of the hours not emitted in the epochs ``ids``."""
    hours = _parts(ledger, "hourly_parts", ids, include).groupBy("hour", "site_id").agg(
        *[F.sum(c).alias(c) for c in ("events", "alerts", "tmp_s", "tmp_n", "bat_s", "bat_n", "sig_s", "sig_n")])
    if ids:
        done = ledger.read("hourly_health", ids).select("hour", "site_id")
        on = (hours["hour"] == done["hour"]) & hours["site_id"].eqNullSafe(done["site_id"])
        hours = hours.join(done, on, "left_anti")
    return hours.select(
        "hour", "site_id",
        F.col("events").alias("event_count"), F.col("alerts").alias("alert_count"),
        mean_from_sums(F.col("tmp_s"), F.col("tmp_n")).alias("avg_temperature_c"),
        mean_from_sums(F.col("bat_s"), F.col("bat_n")).alias("avg_battery_pct"),
        mean_from_sums(F.col("sig_s"), F.col("sig_n")).alias("avg_signal_strength_dbm"),
    )


def device_alert_totals(ledger: BatchLedger, ids: list[int] | None = None) -> DataFrame:
    """Running per-device totals over the given (by default the committed)
    epochs."""
    ids = ledger.committed() if ids is None else ids
    return _parts(ledger, "device_parts", ids).groupBy("device_id").agg(
        F.sum("events").alias("total_events"),
        F.sum("alerts").alias("total_alerts"),
        F.max("last_event_ts").alias("last_event_ts"),
        F.max("last_received_at").alias("last_received_at"),
    )


def stream_feed(events: DataFrame, devices: DataFrame, sites: DataFrame, root: str, window_hours: int = 96) -> BatchLedger:
    """Land the feed window by window and stream each as soon as it is whole.

    ``devices`` and ``sites`` are the clean registers to mark events with.  A later call with a feed that has grown goes on from the last arrival seen;
    rows of that very moment land again and count once."""
    spark = events.sparkSession
    landed, state = f"{root}/landing/sensor_events", f"{root}/state"
    ledger = BatchLedger(spark, state)
    if not ledger.committed():
        # An empty batch lays down the tables, so an empty feed has them too.
        fold_stream_batch(ledger, events.where(F.lit(False)), -1, devices, sites)
    clock = arrival_clock(ledger, ledger.committed())
    if clock:
        events = events.where(F.col("received_at") >= F.lit(clock).cast("timestamp_ntz"))
    landing.land_event_feed(events, landed, window_hours, after_window=lambda: run_event_stream(landed, state, devices, sites))
    return ledger


def run_event_stream(landing_path: str, state_root: str, devices: DataFrame, sites: DataFrame) -> BatchLedger:
    """Process every landed file not yet processed in one micro-batch, and stop
    (``availableNow``).  Restartable: the checkpoint under ``state_root``
    records progress."""
    spark = devices.sparkSession
    ledger = BatchLedger(spark, state_root)
    stream = spark.readStream.schema(RAW_SENSOR_EVENTS).parquet(landing_path)
    query = (
        stream.writeStream.foreachBatch(lambda df, epoch: fold_stream_batch(ledger, df, epoch, devices, sites))
        .option("checkpointLocation", ledger.path("_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return ledger


# -- results ------------------------------------------------------------------

def stream_silver_events(ledger: BatchLedger) -> DataFrame:
    """Clean events appended so far, battery as received."""
    return ledger.read("silver_events")


def stream_late_rows(ledger: BatchLedger) -> DataFrame:
    """Rows that landed too late for their hour, as received."""
    return ledger.read("late_rows")


def stream_site_hourly_health(ledger: BatchLedger) -> DataFrame:
    """Health of the hours that are final, each emitted once."""
    return ledger.read("hourly_health")


def stream_device_alert_counts(ledger: BatchLedger) -> DataFrame:
    """The keyed table of running per-device totals."""
    return ledger.spark.read.parquet(ledger.path("device_alert_counts"))


def stream_alert_feed(ledger: BatchLedger) -> DataFrame:
    """Each alert reading once, cleaned and labelled with its site."""
    return ledger.read("alert_feed")


# -- reference SQL ------------------------------------------------------------
# The streamed results over a whole feed, as DuckDB SQL over the raw tables:
# the first arrival of each distinct reading with a valid time, then the same
# cleaning, lateness rule and aggregates.

def _sql_clean_type(x: str) -> str:
    return sql_domain(x, rules.ALERT_TYPES, "NULL")


STREAM_TABLES_SQL = SILVER_TABLES_SQL + f""",
stream_first AS (
    SELECT event_id, event_ts, device_id, site_id, temperature_c, battery_pct, signal_strength, alert_flag,
           alert_type, min(received_at) AS received_at, arg_min(src_file, received_at) AS src_file
    FROM (SELECT event_id, event_ts, device_id, site_id,
                 CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
                 CASE WHEN isnan(battery_pct) THEN NULL ELSE battery_pct END AS battery_pct,
                 CASE WHEN isnan(signal_strength) THEN NULL ELSE signal_strength END AS signal_strength,
                 alert_flag, alert_type, received_at, src_file
          FROM sensor_events)
    GROUP BY event_id, event_ts, device_id, site_id, temperature_c, battery_pct, signal_strength, alert_flag,
             alert_type
),
stream_accepted AS (
    SELECT *, {sql_ts('event_ts')} AS ts,
           received_at > date_trunc('hour', {sql_ts('event_ts')}) + INTERVAL 3 HOUR AS late
    FROM stream_first WHERE ({sql_ts('event_ts')}) IS NOT NULL
),
stream_clean AS (
    SELECT event_id, ts AS event_ts, device_id, site_id,
           CASE WHEN temperature_c < -50 THEN -50.0 WHEN temperature_c > 100 THEN 100.0
                ELSE temperature_c END AS temperature_c,
           battery_pct,
           CASE WHEN signal_strength BETWEEN -120 AND -20 THEN signal_strength END AS signal_strength,
           alert_flag, {_sql_clean_type('alert_type')} AS alert_type,
           battery_pct IS NULL AS battery_pct_is_null,
           NOT coalesce(signal_strength BETWEEN -120 AND -20, false) AS signal_strength_is_invalid,
           strftime(ts, '%Y-%m-%d') AS event_date,
           CAST(hour(ts) AS INTEGER) AS event_hour,
           coalesce(device_id IN (SELECT device_id FROM silver_devices WHERE status <> 'active'), false)
               AS device_is_inactive,
           received_at, late
    FROM stream_accepted
)
"""

STREAM_SILVER_EVENTS_SQL = STREAM_TABLES_SQL + """
SELECT * EXCLUDE (received_at, late) FROM stream_clean
"""

STREAM_LATE_ROWS_SQL = STREAM_TABLES_SQL + """
SELECT event_id, event_ts, device_id, site_id, temperature_c, battery_pct, signal_strength, alert_flag,
       alert_type, received_at, src_file
FROM stream_accepted WHERE late
"""

STREAM_SITE_HOURLY_HEALTH_SQL = STREAM_TABLES_SQL + f"""
SELECT date_trunc('hour', event_ts) AS hour, site_id, count(*) AS event_count,
       count(*) FILTER (WHERE coalesce(alert_flag, false)) AS alert_count,
       {sql_mean_half_up('temperature_c')} AS avg_temperature_c,
       {sql_mean_half_up('battery_pct')} AS avg_battery_pct,
       {sql_mean_half_up('signal_strength')} AS avg_signal_strength_dbm
FROM stream_clean
WHERE NOT late AND date_trunc('hour', event_ts) + INTERVAL 3 HOUR < (SELECT max(received_at) FROM sensor_events)
GROUP BY ALL
"""

STREAM_DEVICE_ALERT_COUNTS_SQL = STREAM_TABLES_SQL + """
SELECT device_id, count(*) AS total_events, count(*) FILTER (WHERE coalesce(alert_flag, false)) AS total_alerts,
       max(event_ts) AS last_event_ts, max(received_at) AS last_received_at
FROM stream_clean WHERE device_id IS NOT NULL GROUP BY device_id
"""

STREAM_ALERT_FEED_SQL = STREAM_TABLES_SQL + """
SELECT c.event_id, c.event_ts, c.device_id, c.site_id, s.site_name, c.alert_type, c.received_at
FROM stream_clean c LEFT JOIN silver_sites s ON c.site_id = s.site_id
WHERE c.alert_flag
"""
