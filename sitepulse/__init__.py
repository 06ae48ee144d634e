"""Building-sensor telemetry on Spark.

Raw site, device and event tables are landed, cleaned into silver Parquet
tables and summarised into gold reports and dashboard datasets.  Every step is
a DataFrame-to-DataFrame function so Catalyst plans the whole chain.

Layout:

- ``functions``: column expressions (text cleanup, exact rounding, time parsing).
- ``sources``: readers and writers for the raw, landed and silver tables.
- ``operators``: reusable table operators (dedup, imputation, joins, sampling).
- ``plans``: the silver, gold, dashboard, fleet and quality jobs.
- ``streaming``: Structured Streaming versions of event cleaning and health.
- ``jobs``: one entry point per job taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
