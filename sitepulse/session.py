"""Session settings the jobs are designed for.

The library never changes a session's settings by itself; a deployment
passes these to its session builder (or cluster defaults).  They turn on
adaptive execution, which sizes shuffle partitions from measured data,
broadcasts join sides that turn out small, and splits skewed partitions of
sort-merge joins; they also make every date and time derivation use UTC.
"""

from __future__ import annotations

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def apply(builder):
    """Add the recommended settings to a ``SparkSession.Builder``."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder
