"""Cleaning operators: dedup, normalisation, validation and imputation.

All are DataFrame -> DataFrame and generic in their columns, so they compose
with ``DataFrame.transform``.  None uses a Python UDF; dedup and the median
are aggregates with a map-side partial phase, so a hot key (one device sending
a third of all rows) is collapsed before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from sitepulse.functions import (
    nan_to_null,
    parse_strict_date_text,
    parse_strict_ts,
    strip_ws,
    title_case,
    trim_lower,
)
from sitepulse.schemas import LOAD_STAMP

# Text rules understood by normalize_text.
TEXT_RULES = {
    "strip": strip_ws,
    "lower": trim_lower,
    "title": lambda c: title_case(strip_ws(c)),
}


def _pick_by_order(df: DataFrame, keys: Sequence[str], order: str, first: bool) -> DataFrame:
    cols = [c for c in df.columns]
    payload = F.struct(*[F.col(c) for c in cols])
    pick = F.min_by if first else F.max_by
    out = df.groupBy(*keys).agg(pick(payload, F.col(order)).alias("_row"))
    return out.select("_row.*")


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key: the one with the smallest ``order`` value.

    Keys compare exactly (no trimming or case folding).  ``min_by`` is an
    aggregate, so repeated keys collapse map-side before the shuffle.
    """
    return _pick_by_order(df, keys, order, first=True)


def dedup_keep_last(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key: the one with the largest ``order`` value."""
    return _pick_by_order(df, keys, order, first=False)


def nan_as_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Turn NaN into null in the given double columns."""
    return df.withColumns({c: nan_to_null(c) for c in columns})


def dedup_exact(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep one row per distinct combination of ``columns`` (nulls equal).

    Other columns are dropped; the result has exactly ``columns``.
    """
    return df.select(*columns).dropDuplicates(list(columns))


def normalize_text(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Apply a text rule per column: 'strip', 'lower' (strip + lower) or
    'title' (strip + title case)."""
    return df.withColumns({c: TEXT_RULES[rule](F.col(c)) for c, rule in rules.items()})


def domain_to_unknown(df: DataFrame, column: str, allowed: Iterable[str], other: str = "unknown") -> DataFrame:
    """Values outside ``allowed``, null included, become ``other``."""
    c = F.col(column)
    return df.withColumn(column, F.when(c.isin(list(allowed)), c).otherwise(F.lit(other)))


def domain_to_null(df: DataFrame, column: str, allowed: Iterable[str]) -> DataFrame:
    """Values outside ``allowed`` become null."""
    c = F.col(column)
    return df.withColumn(column, F.when(c.isin(list(allowed)), c))


def parse_date(df: DataFrame, column: str) -> DataFrame:
    """Rewrite a date text column as yyyy-MM-dd; bad values become null, the
    row stays."""
    return df.withColumn(column, parse_strict_date_text(column))


def parse_ts(df: DataFrame, column: str) -> DataFrame:
    """Parse a time text column into timestamp_ntz; bad values become null."""
    return df.withColumn(column, parse_strict_ts(column))


def parse_ts_drop_invalid(df: DataFrame, column: str) -> DataFrame:
    """Parse a time text column and drop rows where it is missing or bad."""
    return parse_ts(df, column).where(F.col(column).isNotNull())


def range_null_and_flag(df: DataFrame, column: str, lo: float, hi: float, flag: str) -> DataFrame:
    """Values outside [lo, hi], or null, become null and set ``flag``."""
    c = F.col(column)
    ok = F.coalesce(c.between(lo, hi), F.lit(False))
    return df.withColumns({column: F.when(ok, c), flag: ~ok})


def clip_range(df: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    """Clamp to [lo, hi]; null stays null."""
    c = F.col(column)
    return df.withColumn(column, F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c))


def derive_date_parts(df: DataFrame, ts: str, date_col: str = "event_date", hour_col: str = "event_hour") -> DataFrame:
    """Add the calendar date as yyyy-MM-dd text and the hour of day (0-23)."""
    # to_date and hour read the wall clock of a timestamp_ntz directly, so
    # neither depends on the session time zone.
    return df.withColumns({
        date_col: F.to_date(F.col(ts)).cast("string"),
        hour_col: F.hour(F.col(ts)).cast("int"),
    })


def load_stamp(df: DataFrame, at: str) -> DataFrame:
    """Add the load stamp: one ISO UTC text value for the whole run."""
    return df.withColumn(LOAD_STAMP, F.lit(at))


def filter_alerts(events: DataFrame, by: str = "flag") -> DataFrame:
    """Alert rows, either flagged (``by='flag'``) or typed (``by='type'``).

    A null flag is no alert, whatever the type says."""
    if by == "flag":
        return events.where(F.col("alert_flag"))
    return events.where(F.col("alert_type").isNotNull())


def _value_range(value: Column) -> Column:
    """Number of the range that a value falls into; larger values never have a smaller one.

    Ranges are 0.4 percent wide, so a column of any size has a bounded number
    of them: 2,400 between 0.01 and 100."""
    return F.signum(value) * F.floor(F.log1p(F.abs(value) * F.lit(1e6)) * F.lit(256))


def _value_at(values: Column, place: Column) -> Column:
    """The value at a place, counted from 0, of a list of (value, rows) in any order."""
    start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(None).cast("double").alias("value"))

    def step(state: Column, entry: Column) -> Column:
        seen = state.seen + entry.rows
        reached = state.value.isNull() & (seen > place)
        return F.struct(seen.alias("seen"), F.when(reached, entry.value).otherwise(state.value).alias("value"))

    return F.aggregate(F.array_sort(values), start, step, lambda state: state.value)


def group_medians(hist: DataFrame, by: str, column: str, weight: str) -> DataFrame:
    """(by, _median): exact medians of a ``(by, column, weight)`` histogram, the
    mean of the middle two for an even count.

    Values are counted by range, and only the range that holds the middle is
    looked into.  So a group with millions of different values is spread over
    tasks, and no more than the values of one range are ever held at once."""
    rows = F.when(F.col(column).isNotNull(), F.col(weight)).otherwise(0).cast("long")
    ranges = hist.groupBy(by, _value_range(F.col(column)).alias("_range")).agg(
        F.sum(rows).alias("_n"), F.collect_list(F.struct(F.col(column).alias("value"), rows.alias("rows"))).alias("_values")
    )
    group = Window.partitionBy(by)
    before = F.sum("_n").over(group.orderBy("_range")) - F.col("_n")
    placed = ranges.select("*", before.alias("_before"), F.sum("_n").over(group).alias("_total"))

    def middle(place: Column) -> Column:
        here = (place >= F.col("_before")) & (place < F.col("_before") + F.col("_n"))
        return F.max(F.when(here, _value_at(F.col("_values"), place - F.col("_before"))))

    lower, upper = middle(F.expr("(_total - 1) div 2")), middle(F.expr("_total div 2"))
    return placed.groupBy(by).agg((lower * 0.5 + upper * 0.5).alias("_median"))


def _few_valued_medians(hist: DataFrame, by: str, column: str, weight: str) -> DataFrame:
    """As ``group_medians``, in one step that holds all different values of a group."""
    return hist.groupBy(by).agg(F.percentile(F.col(column), F.lit(0.5), F.col(weight)).alias("_median"))


def median_fills(hist: DataFrame, by: str, column: str, weight: str, few_values: bool = False):
    """Exact fill values from a ``(by, column, weight)`` histogram.

    Returns ``(group_median, fallback)``: a DataFrame (by, _group_median)
    with the median of each group's non-null values (null for the null
    group, which skips the group stage), and a scalar subquery column with
    the median of the group-filled column (measured values plus, per group,
    its nulls at the group median).

    No branch filters the histogram: nulls are excluded inside the
    aggregates and joins are null-safe, so the optimizer pushes no
    branch-specific predicate below the histogram and every branch shares
    the same upstream shuffle.  ``few_values`` saves the counting by range for
    columns of coarse readings, which take some thousand values at most."""
    exact = _few_valued_medians if few_values else group_medians
    medians = exact(hist, by, column, weight)
    group_median = medians.select(by, F.when(F.col(by).isNotNull(), F.col("_median")).alias("_group_median"))
    own = group_median.withColumnRenamed(by, "_by")
    filled = hist.join(own, F.col(by).eqNullSafe(F.col("_by")), "left").select(
        F.lit(0).alias("_all"), F.coalesce(column, "_group_median").alias("_v"), weight
    )
    values = filled.groupBy("_all", "_v").agg(F.sum(weight).alias(weight))
    return group_median, exact(values, "_all", "_v", weight).select("_median").scalar()


def impute_group_median(df: DataFrame, column: str, by: str, flag: str, few_values: bool = False) -> DataFrame:
    """Fill nulls with the exact median of the row's group, then the rest with
    the median of the group-filled column.

    Sets ``flag`` on the rows that were null.  Rows with a null group key skip
    the group stage.  An all-null column stays null.

    Plan: one ``(group, value, count)`` histogram (a partial aggregate, so a
    hot group costs no more than its number of distinct values), exact
    medians from it (``median_fills``), looked up in place by the rows that
    lack a value.
    """
    c = F.col(column)
    hist = df.groupBy(by, column).agg(F.count(F.lit(1)).alias("_n"))
    return fill_in_place(df.withColumn(flag, c.isNull()), column, by, *median_fills(hist, by, column, "_n", few_values))


def fill_in_place(df: DataFrame, column: str, by: str, group_median: DataFrame, fallback: Column) -> DataFrame:
    """Fill nulls from (by, _group_median) rows, then from ``fallback``.

    The medians are one map value, computed before the rows are read, so the
    rows are never shuffled on ``by``.  Meant for groups as few as sites: the
    map holds an entry per group."""
    known = F.col(by).isNotNull() & F.col("_group_median").isNotNull()
    medians = group_median.agg(
        F.map_from_entries(F.collect_list(F.when(known, F.struct(by, "_group_median"))))
    ).scalar()
    return df.withColumn(column, F.coalesce(F.col(column), F.try_element_at(medians, F.col(by)), fallback))
