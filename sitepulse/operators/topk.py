"""Presentation order and top-k cuts.

A sort followed by a limit plans as one TakeOrderedAndProject: every
partition keeps its best n rows and only those travel, so a preview of a
huge table costs n rows per partition, not a global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def view_preview(df: DataFrame, order: Sequence[Column], n: int | None = 10, position: str | None = "position") -> DataFrame:
    """The rows of ``df`` in ``order``, cut to ``n`` (all when None), with an
    optional 1-based ``position`` column."""
    cut = df.orderBy(*order)
    if n is not None:
        cut = cut.limit(int(n))
    if position is None:
        return cut
    return cut.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(position), *df.columns)


def top_k(df: DataFrame, value: str, key: str, k: int, rank: str = "rank") -> DataFrame:
    """The k rows with the largest ``value``, ties by ``key`` ascending,
    numbered 1..k in ``rank``."""
    return view_preview(df, [F.col(value).desc(), F.col(key).asc()], k, rank)
