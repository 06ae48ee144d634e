"""Incremental upkeep of the silver tables and the daily KPIs as batches land.

Raw rows arrive in batches (for events, consecutive windows of
``received_at``; for the device register, ranges of ``src_line``).  Each batch
is folded into a small set of append-only state tables, each partitioned by
batch id:

- ``accepted``: the readings accepted so far (deduplicated, valid time,
  normalised alert type, battery as received).  A batch only adds rows not
  already accepted, compared on the nine reading columns.
- ``battery_hist``: (site_id, battery value, rows) deltas, from which the
  exact site and overall medians of the fill are derived.
- ``daily_parts``: additive per (date, site_id) partial sums for the KPIs,
  with measured and missing battery counts kept apart so the mean can be
  recomputed when the fill values move.
- ``daily_devices``: distinct (date, site_id, device_id) triples.

A batch writes its own folder of each state table and then a commit record
with its batch id.  Readers only look at committed batch ids, so a stop between
the two leaves nothing visible; the redo replaces the unfinished folders, and a
committed batch is skipped when replayed.  A batch id is a hash of the batch's
rows: a window that has gained rows since the last run is a new batch, of which
only the readings not yet accepted count.  The stored tables are rebuilt from the state tables, whose
size depends on sites, devices, days and distinct readings values, never on
a scan of all events.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructType

from sitepulse import rules
from sitepulse.functions import mean_from_sums, scaled_long
from sitepulse.operators import clean, joins
from sitepulse.plans import silver
from sitepulse.plans.gold import DAILY_COLUMNS
from sitepulse.schemas import LOAD_STAMP, RAW_SENSOR_EVENTS, READING_COLUMNS, SILVER_EVENT_COLUMNS
from sitepulse.sources import sinks


def write_batch(df: DataFrame, path: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Replace batch ``batch_id``'s partitions of the table at ``path``
    (further partitioned by ``by``), leaving other batches untouched."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by).parquet(
        f"{path}/batch={int(batch_id)}")


def reading_day(ts: str = "event_ts"):
    """Partition column of accepted readings: the reading's date as text."""
    return F.to_date(F.col(ts)).cast("string")


def anti_join_seen(new: DataFrame, seen: DataFrame) -> DataFrame:
    """Rows of ``new`` whose nine reading columns match no row of ``seen``
    (nulls equal).  Both carry the ``_day`` partition column: ``seen`` is
    first cut to the days present in ``new`` (a short list of dates, read
    from the new rows), so partition pruning limits each batch to the
    history of its own days instead of everything accepted so far."""
    days = [r._day for r in new.select("_day").distinct().collect()]
    seen = seen.where(F.col("_day").isin(days))
    cond = [new["_day"] == seen["_day"]] + [new[c].eqNullSafe(seen[c]) for c in READING_COLUMNS]
    return new.join(seen, cond, "left_anti")


class BatchLedger:
    """Commit records of a batched job under ``<root>/_commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    COMMITS_SCHEMA = "batch_id long, rows long, batch long"

    def committed(self) -> list[int]:
        """Ids of committed batches (read with a declared schema, so no job
        is spent inferring it)."""
        df = sinks.read_if_written(self.spark, self.path("_commits"), self.COMMITS_SCHEMA)
        return [] if df is None else sorted(r.batch_id for r in df.select("batch_id").distinct().collect())

    def commit(self, batch_id: int, rows: int) -> None:
        write_batch(self.spark.createDataFrame([(int(batch_id), int(rows))], "batch_id long, rows long"),
                    self.path("_commits"), batch_id)

    def read(self, name: str, ids: list[int] | None = None, schema: StructType | None = None) -> DataFrame:
        """A state table restricted to committed batches (``ids`` when the
        caller already has them).  Tables that may hold no file yet, as all
        batches were empty, need their ``schema``."""
        ids = self.committed() if ids is None else ids
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(StructType([*schema.fields]).add("batch", LongType()))
        return reader.parquet(self.path(name)).where(F.col("batch").isin(ids)).drop("batch")


# -- events -------------------------------------------------------------------

def _accepted_rows(raw_batch: DataFrame) -> DataFrame:
    return (
        silver.valid_readings(raw_batch)
        .transform(silver.normalize_alerts)
        .withColumn("battery_pct_is_null", F.col("battery_pct").isNull())
    )


def _dated(raw: DataFrame) -> DataFrame:
    return _accepted_rows(raw).withColumn("_day", reading_day())


def _accepted(ledger: BatchLedger, ids: list[int]) -> DataFrame:
    """Accepted readings of the given batches, with their day."""
    nothing = ledger.spark.createDataFrame([], RAW_SENSOR_EVENTS)
    return ledger.read("accepted", ids, _dated(nothing).schema)


def fold_event_batch(ledger: BatchLedger, raw_batch: DataFrame, batch_id: int) -> None:
    """Fold one batch of raw events into the state tables and commit it."""
    ids = ledger.committed()
    if batch_id in ids:
        return
    new = _dated(raw_batch)
    if ids:
        new = anti_join_seen(new, _accepted(ledger, ids).select("_day", *READING_COLUMNS))
    write_batch(new, ledger.path("accepted"), batch_id, by=("_day",))
    delta = _accepted(ledger, [batch_id]).drop("_day")
    write_batch(delta.groupBy("site_id", "battery_pct").agg(F.count(F.lit(1)).alias("_n")),
                 ledger.path("battery_hist"), batch_id)
    write_batch(_daily_parts(delta), ledger.path("daily_parts"), batch_id)
    write_batch(
        delta.select(F.to_date("event_ts").alias("date"), "site_id", "device_id").distinct(),
        ledger.path("daily_devices"), batch_id,
    )
    write_batch(raw_batch.select("src_file").distinct(), ledger.path("landed_files"), batch_id)
    ledger.commit(batch_id, delta.count())


def _daily_parts(rows: DataFrame) -> DataFrame:
    lo, hi = rules.SIGNAL_RANGE
    s = F.col("signal_strength")
    valid_signal = F.when(s.between(lo, hi), s)
    tlo, thi = rules.TEMPERATURE_RANGE
    t = F.col("temperature_c")
    temp = F.when(t < tlo, F.lit(tlo)).when(t > thi, F.lit(thi)).otherwise(t)
    return rows.groupBy(F.to_date("event_ts").alias("date"), "site_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.coalesce(F.col("alert_flag"), F.lit(False))).alias("total_alerts"),
        F.count_if(F.col("alert_type").isin(list(rules.CRITICAL_ALERT_TYPES))).alias("critical_alerts"),
        F.sum(scaled_long(valid_signal)).alias("sig_s"), F.count(valid_signal).alias("sig_n"),
        F.sum(scaled_long(temp)).alias("tmp_s"), F.count(temp).alias("tmp_n"),
        F.sum(scaled_long("battery_pct")).alias("bat_s"), F.count("battery_pct").alias("bat_n"),
        F.count_if(F.col("battery_pct").isNull()).alias("bat_null"),
    )


def battery_fills(ledger: BatchLedger, ids: list[int] | None = None):
    """Per-site exact median fills and the overall fallback (a scalar
    subquery), from the committed battery histogram."""
    hist = ledger.read("battery_hist", ids).groupBy("site_id", "battery_pct").agg(F.sum("_n").alias("_n"))
    return clean.median_fills(hist, "site_id", "battery_pct", "_n", few_values=True)


def _filled(ledger: BatchLedger, ids: list[int], rows: DataFrame) -> DataFrame:
    """Rows with missing batteries at the medians over the batches ``ids``."""
    return clean.fill_in_place(rows, "battery_pct", "site_id", *battery_fills(ledger, ids))


def _finished(rows: DataFrame, silver_devices_df: DataFrame) -> DataFrame:
    out = silver.finish_readings(rows.drop("_day"), silver_devices_df)
    return out.select(*[c for c in SILVER_EVENT_COLUMNS if c != LOAD_STAMP])


def merged_silver_events(ledger: BatchLedger, silver_devices_df: DataFrame) -> DataFrame:
    """The silver events table over all committed batches: accepted rows
    with batteries filled from the current medians, then finished as in
    ``silver.silver_events`` (no load stamp)."""
    ids = ledger.committed()
    return _finished(_filled(ledger, ids, _accepted(ledger, ids)), silver_devices_df)


#: The stored silver events table, and its part for readings without a measured battery.
MERGED_EVENTS = "silver_events_by_batch"
FILLED_PART = -1


def store_merged_events(ledger: BatchLedger, silver_devices_df: DataFrame) -> DataFrame:
    """Bring the stored table up to ``merged_silver_events`` and return it.

    Readings with a measured battery don't change any more, so those of a batch
    are written once, to a part of their own.  The others follow the medians and are
    replaced together.  When other devices are inactive than before, all
    parts are written anew."""
    ids = ledger.committed()
    inactive = joins.non_active_ids(silver_devices_df).agg(
        F.sum(F.xxhash64("device_id").cast("decimal(38,0)")).cast("string")).first()[0] or ""
    record = sinks.read_if_written(ledger.spark, ledger.path("_merged"), "inactive string, batch long")
    stored = {r.batch for r in record.where(F.col("inactive") == inactive).collect()} if record is not None else set()
    for batch_id in (i for i in ids if i not in stored):
        measured = _accepted(ledger, [batch_id]).where(~F.col("battery_pct_is_null"))
        write_batch(_finished(measured, silver_devices_df), ledger.path(MERGED_EVENTS), batch_id)
        write_batch(ledger.spark.createDataFrame([(inactive,)], "inactive string").coalesce(1), ledger.path("_merged"), batch_id)
    missing = _filled(ledger, ids, _accepted(ledger, ids).where("battery_pct_is_null"))
    write_batch(_finished(missing, silver_devices_df), ledger.path(MERGED_EVENTS), FILLED_PART)
    return ledger.read(MERGED_EVENTS, [*ids, FILLED_PART])


def incremental_daily_kpis(ledger: BatchLedger, sites: DataFrame) -> DataFrame:
    """site_daily_kpis over all committed batches, from the state tables.

    Missing batteries count at their site's current fill value, so a moved
    median updates every affected day without re-reading events."""
    ids = ledger.committed()
    parts = ledger.read("daily_parts", ids).groupBy("date", "site_id").agg(
        *[F.sum(c).alias(c) for c in ("total_events", "total_alerts", "critical_alerts", "sig_s", "sig_n",
                                      "tmp_s", "tmp_n", "bat_s", "bat_n", "bat_null")]
    )
    devices = ledger.read("daily_devices", ids).groupBy("date", "site_id").agg(
        F.countDistinct("device_id").alias("unique_devices_reporting"))
    group_median, fallback = battery_fills(ledger, ids)
    fill = F.coalesce(F.col("_group_median"), fallback)
    with_fill = parts.join(group_median, "site_id", "left").withColumn("_fill", fill)
    filled_n = F.col("bat_n") + F.when(F.col("_fill").isNotNull(), F.col("bat_null")).otherwise(F.lit(0))
    filled_s = F.coalesce(F.col("bat_s"), F.lit(0)) + F.coalesce(scaled_long(F.col("_fill")) * F.col("bat_null"), F.lit(0))
    # A null site_id is a group of its own, so the join is null-safe.
    on = (with_fill["date"] == devices["date"]) & with_fill["site_id"].eqNullSafe(devices["site_id"])
    kpi = with_fill.join(devices, on, "left").select(
        with_fill["date"], with_fill["site_id"], "total_events",
        F.coalesce(F.col("unique_devices_reporting"), F.lit(0)).alias("unique_devices_reporting"),
        "total_alerts", "critical_alerts",
        mean_from_sums(F.col("sig_s"), F.col("sig_n")).alias("avg_signal_strength_dbm"),
        mean_from_sums(F.col("tmp_s"), F.col("tmp_n")).alias("avg_temperature_c"),
        mean_from_sums(filled_s, filled_n).alias("avg_battery_pct"),
    )
    out = kpi.join(sites.select("site_id", "site_name", "region", "site_category"), "site_id", "left")
    return out.select(*DAILY_COLUMNS)


def event_batches(raw_events: DataFrame, batch_days: int = 4) -> DataFrame:
    """Tag raw events with a batch id: consecutive ``batch_days``-day
    windows of ``received_at``, numbered in arrival order."""
    day = F.unix_date(F.to_date("received_at"))
    return raw_events.withColumn("_batch", F.floor(day / F.lit(batch_days)).cast("long"))


def new_batches(ledger: BatchLedger, tagged: DataFrame) -> list[tuple[int, int]]:
    """(window, batch id) of the windows whose rows were not folded yet as they are now."""
    row = F.xxhash64(*[c for c in tagged.columns if c != "_batch"]).cast("decimal(38,0)")
    marks = tagged.groupBy("_batch").agg(F.count(F.lit(1)).alias("rows"), F.sum(row).cast("string").alias("mark"))
    found = marks.select("_batch", F.xxhash64("_batch", "rows", "mark").alias("id")).orderBy("_batch").collect()
    done = set(ledger.committed())
    return [(r._batch, r.id) for r in found if r.id not in done]


def run_event_batches(ledger: BatchLedger, raw_events: DataFrame, batch_days: int = 4,
                      after_batch: Callable[[], None] = lambda: None) -> None:
    """Fold the new and the grown windows of the raw feed into the ledger, in
    order, and call ``after_batch`` after each."""
    if not ledger.committed():
        # An empty batch lays down the state tables, so an empty feed has them too.
        fold_event_batch(ledger, raw_events.where(F.lit(False)), 0)
    tagged = event_batches(raw_events, batch_days)
    for window, batch_id in new_batches(ledger, tagged):
        fold_event_batch(ledger, tagged.where(F.col("_batch") == window).drop("_batch"), batch_id)
        after_batch()


# -- devices ------------------------------------------------------------------

def fold_device_batch(ledger: BatchLedger, raw_lines: DataFrame, batch_id: int) -> None:
    """Store one batch of register lines, cleaned, with their src_line."""
    if batch_id in ledger.committed():
        return
    cleaned = silver.silver_devices(raw_lines, at="").drop(LOAD_STAMP).join(
        raw_lines.groupBy("device_id").agg(F.max("src_line").alias("src_line")), "device_id"
    )
    write_batch(cleaned, ledger.path("device_lines"), batch_id)
    ledger.commit(batch_id, ledger.read("device_lines", [batch_id]).count())


def upserted_devices(ledger: BatchLedger) -> DataFrame:
    """The device table after all committed upserts: the latest line wins."""
    lines = ledger.read("device_lines")
    latest = lines.groupBy("device_id").agg(F.max_by(F.struct(*[c for c in lines.columns]), "src_line").alias("r"))
    return latest.select("r.*").drop("src_line").select(
        "device_id", "site_id", "device_type", "install_date", "firmware_version", "status")


def run_device_batches(ledger: BatchLedger, raw_devices: DataFrame, lines_per_batch: int = 1_000_000,
                       after_batch: Callable[[], None] = lambda: None) -> None:
    """Fold the new and the grown line ranges of the register into the ledger,
    and call ``after_batch`` after each."""
    if not ledger.committed():
        fold_device_batch(ledger, raw_devices.where(F.lit(False)), 0)
    tagged = raw_devices.withColumn("_batch", F.floor(F.col("src_line") / F.lit(lines_per_batch)).cast("long"))
    for lines, batch_id in new_batches(ledger, tagged):
        fold_device_batch(ledger, tagged.where(F.col("_batch") == lines).drop("_batch"), batch_id)
        after_batch()


def store_table(df: DataFrame, path: str) -> None:
    """Replace a stored result table."""
    sinks.replace_parquet(df, path)
