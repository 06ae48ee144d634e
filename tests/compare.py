"""Comparing a DataFrame with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

RAW = ("site_master", "devices", "sensor_events")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def normalized(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(df, source_dir: str, sql: str, drop=(), digits: int = 6) -> None:
    """The DataFrame and the SQL give the same columns and the same rows."""
    cols = [c for c in df.columns if c not in drop]
    got = [tuple(r) for r in df.select(*cols).collect()]
    sql_cols, want = duckdb_rows(source_dir, sql)
    assert [c for c in sql_cols if c not in drop] == cols, (sql_cols, cols)
    keep = [i for i, c in enumerate(sql_cols) if c not in drop]
    want = [tuple(r[i] for i in keep) for r in want]
    g, w = normalized(got, digits), normalized(want, digits)
    missing, extra = w - g, g - w
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(want)}; missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
    )
