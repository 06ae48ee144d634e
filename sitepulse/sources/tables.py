"""Reading the raw tables as they land from the field.

The source folder holds one Parquet dataset per raw table
(``site_master.parquet``, ``devices.parquet``, ``sensor_events.parquet``), or
headed CSV files of these names (``site_master.csv``, ...).
Columns are selected by name, so a file with extra or reordered columns still
binds correctly, and Catalyst prunes what a job does not use.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sitepulse.schemas import RAW_SCHEMAS
from sitepulse.sources import landing, sinks


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table, columns bound by name in schema order.

    The declared schema is handed to the reader, so no job is spent
    inferring it from file footers; Parquet columns are matched by name.
    Without a Parquet table, the CSV file of the same name is read."""
    schema = RAW_SCHEMAS[name]
    df = sinks.read_if_written(spark, table_path(source_dir, name), schema)
    if df is None:
        return landing.read_csv_table(spark, f"{source_dir.rstrip('/')}/{name}.csv", name)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class RawTables:
    """The three raw inputs of the pipeline."""

    sites: DataFrame
    devices: DataFrame
    events: DataFrame


def read_raw_tables(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables(
        sites=read_table(spark, source_dir, "site_master"),
        devices=read_table(spark, source_dir, "devices"),
        events=read_table(spark, source_dir, "sensor_events"),
    )
