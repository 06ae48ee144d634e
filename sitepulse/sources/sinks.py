"""Writing tables so that a rerun always ends with complete output.

``replace_parquet`` writes with Spark's committer: task files are staged and
only published when the job commits, and ``overwrite`` replaces the whole
folder, so a rerun after a failure leaves the full new table and nothing of
an earlier run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def replace_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the Parquet table at ``path`` with ``df``.

    Partitioned tables are first dealt by their partition columns.  Adaptive
    execution then splits large partitions and joins small ones, so the number
    of files follows the size of the data."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("compression", "snappy").partitionBy(*partition_by)
    writer.parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame | None:
    """The table at ``path``, or None if nothing was ever written there.

    Any other failure to read is raised, so a storage error never looks like
    a job that has not started."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def replace_parquet_mirrored(df: DataFrame, *paths: str) -> None:
    """Replace the table at the first path, then copy what was written to
    the other paths (e.g. object store and a local mirror), so every copy
    holds the same rows even if ``df`` is not deterministic."""
    first, *rest = paths
    replace_parquet(df, first)
    written = df.sparkSession.read.parquet(first)
    for p in rest:
        replace_parquet(written, p)


def replace_csv(df: DataFrame, path: str) -> None:
    """Replace the headed CSV folder at ``path``; values are written as they
    are (no trimming), null as an empty field.  Files hold at most two
    million rows each, so readers that cannot split a file (multi-line
    values) still get parallelism; within a task, file names follow row
    order."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("escapeQuotes", True)
        .option("escape", '"')
        .option("maxRecordsPerFile", 2_000_000)
        .csv(path)
    )
