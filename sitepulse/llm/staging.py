"""Intermediate tables in the shared workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sitepulse.sources import workspace


def staged(table: DataFrame, name: str) -> DataFrame:
    """``workspace.staged`` for the corpus operators."""
    return workspace.staged(table, "llm", name)
