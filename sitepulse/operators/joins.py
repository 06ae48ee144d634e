"""Joins between events and the site and device dimensions.

Gold jobs aggregate events first and join the dimension onto the (much
smaller) aggregate, so the event side never shuffles for a join.  Where a
per-row join is needed, the join strategy is left to Spark: with adaptive
execution on, a dimension whose measured size is under
``spark.sql.adaptive.autoBroadcastJoinThreshold`` is broadcast and a larger
one is sort-merge joined.  As one device may send a third of all events, such
joins deal the events of every device over ``SPREAD`` tasks.  Jobs that write
their tables count the ids to look up first, and broadcast up to
``BROADCAST_IDS`` of them instead.  Nothing is broadcast on faith.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def enrich_with_sites(df: DataFrame, sites: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Left join site attributes on ``site_id``; unlisted sites get nulls."""
    return df.join(sites.select("site_id", *cols), "site_id", "left")


def enrich_with_devices(df: DataFrame, devices: DataFrame, cols: Sequence[str] | dict) -> DataFrame:
    """Left join device attributes on ``device_id``; unlisted devices get nulls.

    ``cols`` is a list of names or a mapping of name -> output alias.
    """
    if isinstance(cols, dict):
        sel = [F.col(k).alias(v) for k, v in cols.items()]
    else:
        sel = [F.col(c) for c in cols]
    return df.join(devices.select("device_id", *sel), "device_id", "left")


#: Tasks over which a per-row join spreads the rows of one key.
SPREAD = 16


def spread_join(rows: DataFrame, ids: DataFrame, key: str, how: str, spread: int = SPREAD) -> DataFrame:
    """Join ``rows`` with a table of at most one row per ``key``, for keys that very many rows share.

    The keyed table is repeated once per task of a key, and each row picks one
    of them by its content.  ``how`` is inner, left, left_semi or left_anti; null keys match
    nothing."""
    slots = ids.withColumn("_slot", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    content = F.xxhash64(*[c for c in rows.columns if c != key])
    return rows.withColumn("_slot", F.pmod(content, F.lit(spread)).cast("int")).join(slots, [key, "_slot"], how).drop("_slot")


def non_active_ids(devices: DataFrame) -> DataFrame:
    """Ids with some line whose status is not exactly 'active' (null counts as not active)."""
    return devices.where(~F.col("status").eqNullSafe("active")).select("device_id").distinct()


#: Ids that every executor can hold: a million take about 100 MB.
BROADCAST_IDS = 1_000_000


def few_non_active(devices: DataFrame, most: int = BROADCAST_IDS) -> bool:
    """Whether the register has no more than ``most`` non-active ids, by counting them."""
    return non_active_ids(devices).limit(most + 1).count() <= most


def flag_inactive_devices(events: DataFrame, devices: DataFrame, flag: str = "device_is_inactive", few: bool = False) -> DataFrame:
    """Mark events whose device is listed with a status other than 'active'.

    Removes no row; devices missing from the dimension get ``False``.  With
    ``few`` (see ``few_non_active``) the ids are broadcast and no event is shuffled."""
    hits = non_active_ids(devices).withColumn(flag, F.lit(True))
    out = events.join(F.broadcast(hits), "device_id", "left") if few else spread_join(events, hits, "device_id", "left")
    return out.select(*events.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag))


def events_from_non_active(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Events whose device_id equals that of some register line whose status
    is not exactly 'active' (null counts as not active)."""
    return spread_join(events, non_active_ids(devices), "device_id", "left_semi").select(*events.columns)


def latest_day(daily: DataFrame, date_col: str = "date") -> DataFrame:
    """Rows dated on the greatest date present.

    ``daily`` is a per-day summary (days x sites rows), so the greatest date
    is taken with a window over it rather than a separate subquery: the
    filter then applies to a window output and is not pushed below the
    summary's aggregate, and the events are aggregated once."""
    latest = F.max(F.col(date_col)).over(Window.partitionBy())
    return daily.withColumn("_latest", latest).where(F.col(date_col) == F.col("_latest")).drop("_latest")


def densify_daily(keys: DataFrame, series: DataFrame, dates: DataFrame, key: str, date_col: str, value: str) -> DataFrame:
    """Give every row of ``keys`` a value on each date of ``dates``, 0 when
    ``series`` (key, date_col, value) has none.

    The axis is the sorted set of distinct dates, one array bounded by the
    time span; each key row is expanded over it with ``explode`` and the
    series is left-joined on.  ``keys`` is small by construction (a top-k
    list), so the grid is keys x dates rows.
    """
    axis = dates.agg(F.sort_array(F.collect_set(date_col))).scalar()
    grid = keys.select("*", F.explode(axis).alias(date_col))
    out = grid.join(series.select(key, date_col, value), [key, date_col], "left")
    return out.withColumn(value, F.coalesce(F.col(value), F.lit(0)).cast("long"))
