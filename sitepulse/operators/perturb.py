"""Reproducible sampling and test-data perturbation at table scale.

Every random choice is drawn from a seeded 64-bit hash of the row's content,
so it does not depend on partitioning, file layout or task order: the same
seed and the same rows give the same result on any cluster.  Identical rows
hash alike, which is what makes ``inject_duplicates`` undoable by exact dedup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from sitepulse import rules

_TWO63 = float(2 ** 63)


def row_hash(df: DataFrame, seed: int, salt: str = "", columns: Sequence[str] | None = None) -> Column:
    """A seeded 64-bit hash of the row's values (nulls included)."""
    cols = [F.col(c) for c in (columns or df.columns)]
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols)


def uniform(df: DataFrame, seed: int, salt: str) -> Column:
    """A value in [0, 1) drawn from the row's content."""
    return row_hash(df, seed, salt).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(_TWO63)


def shuffle_rows(df: DataFrame, seed: int = 42, key: str = "shuffle_key") -> DataFrame:
    """Add a reproducible random sort key; ordering by it shuffles the rows."""
    return df.withColumn(key, row_hash(df, seed, "shuffle"))


def sample_n(df: DataFrame, n: int = 200, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows without replacement.

    The rows with the n smallest seeded hashes are taken (ties broken by the
    row's values); this plans as a top-n per partition and one final merge,
    so at most n rows per partition travel."""
    key = row_hash(df, seed, "sample")
    cols = list(df.columns)
    ordered = df.select("*", key.alias("_k")).orderBy("_k", *cols).limit(int(n))
    return ordered.select(*cols)


def inject_duplicates(df: DataFrame, n: int = 200, seed: int = 42) -> DataFrame:
    """The table plus, once more, the rows ``sample_n`` picks."""
    return df.unionByName(sample_n(df, n, seed))


def inject_defects(
    df: DataFrame,
    seed: int = 42,
    battery_rate: float = 0.08,
    signal_rate: float = 0.05,
    battery: str = "battery_pct",
    signal: str = "signal_strength",
    sentinels: Sequence[float] = rules.SIGNAL_SENTINELS,
) -> DataFrame:
    """Null a share of batteries and swap a share of signals for sentinels.

    Of the rows with a battery level, ``battery_rate`` lose it; of those whose
    signal is no sentinel yet, ``signal_rate`` get one, each with equal chance.
    Every row is decided by its own content and the seed alone, so equal rows
    fare alike and other rows do not matter."""
    b, s = F.col(battery), F.col(signal)
    b_ok = b.isNotNull() & ~F.isnan(b)
    s_ok = ~F.coalesce(s.isin(list(sentinels)), F.lit(False))
    u_b = uniform(df, seed, "battery")
    u_s = uniform(df, seed, "signal")
    pick = F.pmod(row_hash(df, seed, "sentinel"), F.lit(len(sentinels)))
    sentinel = F.element_at(F.array(*[F.lit(float(v)) for v in sentinels]), (pick + 1).cast("int"))
    return df.withColumns({
        battery: F.when(b_ok & (u_b < battery_rate), F.lit(None).cast("double")).otherwise(b),
        signal: F.when(s_ok & (u_s < signal_rate), sentinel).otherwise(s),
    })
