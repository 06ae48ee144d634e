"""Readers and writers: raw tables, landed CSV, silver Parquet, workspaces."""

from sitepulse.sources.tables import RawTables, read_raw_tables, read_table
from sitepulse.sources.workspace import workspace_root, new_run_root, staged

__all__ = ["RawTables", "read_raw_tables", "read_table", "workspace_root", "new_run_root", "staged"]
