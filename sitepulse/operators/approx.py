"""Approximate aggregates for when exact ones cost too much at scale.

- distinct counts with HyperLogLog++ (``approx_count_distinct``),
- medians and percentiles with Greenwald-Khanna summaries
  (``percentile_approx``),
- heavy hitters with mergeable Misra-Gries summaries: each partition keeps at
  most ``k`` counters while streaming its rows in Arrow batches, and the
  summaries are merged with Spark aggregates.  Every count is under-estimated
  by at most T / (k + 1), T being the number of counted rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

from sitepulse.operators import clean


def approx_distinct(c, rsd: float = 0.01) -> Column:
    """Approximate distinct count as a double (relative error about ``rsd``)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.approx_count_distinct(col, rsd).cast("double")


def approx_quantiles(c, probs, accuracy: int = 100_000) -> Column:
    """Approximate percentiles: an array, one value per probability."""
    col = F.col(c) if isinstance(c, str) else c
    return F.percentile_approx(col, list(probs), accuracy)


def impute_group_median_approx(df: DataFrame, column: str, by: str, flag: str, accuracy: int = 10_000) -> DataFrame:
    """Like ``clean.impute_group_median`` but with approximate medians.

    The group median and the overall median of the group-filled column are
    each within 1/accuracy of the exact median's rank.  Both are single
    aggregates with bounded per-group state, whatever the group size, and the
    rows look the medians up in place: a join would gather all rows of a group
    in one task."""
    c = F.col(column)
    medians = df.groupBy(by).agg(F.percentile_approx(c, 0.5, accuracy).alias("_group_median"))
    filled = clean.fill_in_place(df.withColumn(flag, c.isNull()), column, by, medians, F.lit(None).cast("double"))
    fallback = filled.agg(F.percentile_approx(c, 0.5, accuracy)).scalar()
    return filled.withColumn(column, F.coalesce(c, fallback))


def _misra_gries(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        for batch in batches:
            for key, n in batch["key"].value_counts().items():
                counters[key] = counters.get(key, 0) + int(n)
            if len(counters) > k:
                # Subtract the (k+1)-th largest count from all and drop the
                # counters that fall to zero or below.
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {key: n - cut for key, n in counters.items() if n > cut}
        yield pd.DataFrame({"key": list(counters.keys()), "count": list(counters.values())}, columns=["key", "count"])

    return run


def heavy_hitters(df: DataFrame, key: str, k: int = 2000, top: int = 20) -> DataFrame:
    """Keys with the largest (approximate) counts, at most ``top`` rows.

    Each partition builds a Misra-Gries summary of at most ``k`` counters;
    the summaries are summed per key and reduced once more to the k largest
    minus the (k+1)-th, which keeps the error bound T / (k + 1).  Any key
    with more than T / (k + 1) rows is guaranteed to survive."""
    keys = df.where(F.col(key).isNotNull()).select(F.col(key).cast("string").alias("key"))
    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField("count", T.LongType())])
    partial = keys.mapInPandas(_misra_gries(k), schema)
    merged = partial.groupBy("key").agg(F.sum("count").alias("count"))
    # The (k+1)-th largest merged count, 0 when there are at most k keys.
    cut = merged.orderBy(F.col("count").desc(), F.col("key")).limit(k + 1).agg(
        F.when(F.count(F.lit(1)) > k, F.min("count")).otherwise(F.lit(0))
    ).scalar()
    reduced = merged.select("key", (F.col("count") - cut).alias("count")).where(F.col("count") > 0)
    return reduced.orderBy(F.col("count").desc(), F.col("key")).limit(top).select(
        F.col("key").alias(key), F.col("count").alias("approx_count")
    )
