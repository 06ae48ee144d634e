"""Where jobs write their tables.

Output goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor and a restarted driver see the same
files.  Only a session on one machine may go without that setting (a laptop or
a test); it then gets a fresh temporary folder, set once on the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def workspace_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating a local one if unset."""
    context = spark.sparkContext
    root = spark.conf.get(_CONF, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="sitepulse-")
        spark.conf.set(_CONF, root)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_root(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used: ``<workspace>/sitepulse/<job>/<uuid>``."""
    return f"{workspace_root(spark)}/sitepulse/{job}/{uuid.uuid4().hex}"


def staged(table: DataFrame, job: str, name: str) -> DataFrame:
    """Write a table to a new folder of the workspace and read it back.

    Later steps read files instead of repeating the work, survive the loss of
    executors, and Spark knows the table's true size when it plans joins.
    """
    path = f"{new_run_root(table.sparkSession, job)}/{name}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
