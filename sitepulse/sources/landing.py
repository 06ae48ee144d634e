"""The bronze layer: raw tables landed as headed CSV under ``raw/<table>/``.

Landing keeps every value byte for byte (no trimming, tabs and no-break
spaces included), writes null as an empty field and keeps file order: the
register tables by ``src_line``, the event feed by ``received_at``, via a
range-partitioned sort so part files follow each other in that order.

Reading landed files back binds columns by header name, treats the usual
missing-value tokens as null and parses numbers, flags and times leniently:
text that does not parse becomes null and is counted, not fatal.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from multiprocessing.pool import ThreadPool
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession, functions as F, types as T

from sitepulse import rules
from sitepulse.schemas import RAW_SCHEMAS
from sitepulse.sources import sinks

# Columns that fix file order when a table is landed.  The event feed is
# ordered by arrival; the further columns only break ties, so that a burst of
# rows with one arrival time can still be split across sort partitions.
LANDING_ORDER = {
    "site_master": ("src_line",),
    "devices": ("src_line",),
    "sensor_events": ("received_at", "src_file", "event_id"),
}


def raw_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/raw/{table}"


def land_table(df: DataFrame, root: str, table: str, order: Sequence[str] | None = None) -> int:
    """Write one table as headed CSV under ``<root>/raw/<table>/``; returns the
    rows written, counted on their way to the files."""
    order = order or LANDING_ORDER.get(table)
    out = df.orderBy(*order) if order else df
    written = Observation()
    sinks.replace_csv(out.observe(written, F.count(F.lit(1)).alias("rows")), raw_path(root, table))
    return written.get.get("rows", 0)


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    return (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("inferSchema", False)
    )


def _files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The data files at ``path`` by the column names of their header lines.

    Each file's first line is read by a small job of its own, several at a
    time, so this costs as much as there are files, not as they hold."""
    files = spark.read.text(path).inputFiles()
    with ThreadPool(16) as pool:
        headers = pool.map(lambda f: tuple(_csv_reader(spark).csv(unquote(f)).columns), files)
    found: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, headers, strict=True):
        if header:
            found.setdefault(header, []).append(unquote(file))
    return found


def _numbered(text: DataFrame, column: str, files: DataFrame) -> DataFrame:
    """Add the place of each line among all files, in order of file name and line.

    A multi-line file is read by one task from top to bottom, so the counter of
    rows within a partition (33 bits) rises along each file."""
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = text.withColumns({"_row": row, "_file": F.input_file_name()}).join(F.broadcast(files), "_file", "left")
    number = F.shiftleft(F.col("_nth"), 33).bitwiseOR(F.col("_row"))
    return placed.withColumn(column, number.cast("string")).drop("_row", "_file", "_nth")


def read_landed_text(spark: SparkSession, path: str, line_number: str | None = None) -> DataFrame:
    """CSV files as all-text columns, each file bound by its own header line.

    ``path`` is a file or a folder.  Files may order their columns differently
    or lack some, which are then null.  ``line_number`` names a column to fill
    with the order of lines in files that do not bring it."""
    by_header = _files_by_header(spark, path)
    names = sorted(f for files in by_header.values() for f in files)
    order = [(quote(f, safe="/:"), i) for i, f in enumerate(names)]
    parts = []
    for header, files in by_header.items():
        schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
        part = _csv_reader(spark).option("multiLine", True).schema(schema).csv(files)
        if line_number and line_number not in header:
            part = _numbered(part, line_number, spark.createDataFrame(order, "_file string, _nth long"))
        parts.append(part)
    if not parts:
        return spark.createDataFrame([], T.StructType())
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _null_tokens(c: str) -> F.Column:
    col = F.col(c)
    return F.when((col == "") | col.isin(list(rules.MISSING_TOKENS)), F.lit(None).cast("string")).otherwise(col)


def _typed(c: str, dtype: T.DataType) -> F.Column:
    text = _null_tokens(c)
    if isinstance(dtype, T.BooleanType):
        low = F.lower(text)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    if isinstance(dtype, T.StringType):
        return text
    return text.try_cast(dtype)


def typed_scan(text: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind text columns by name to ``schema`` and parse them; a column the
    files lack comes back as null."""
    present = set(text.columns)
    return text.select(*[
        (_typed(f.name, f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def parse_failures(text: DataFrame, schema: T.StructType) -> DataFrame:
    """Per column: fields holding text that did not parse into its type."""
    present = [f for f in schema.fields if f.name in text.columns and not isinstance(f.dataType, T.StringType)]
    aggs = [F.count_if(_null_tokens(f.name).isNotNull() & _typed(f.name, f.dataType).isNull()).alias(f.name)
            for f in present]
    if not aggs:
        return text.sparkSession.createDataFrame([], "column_name string, failed_fields bigint")
    wide = text.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("failed_fields"))
                      for f in present])
    return wide.select(F.explode(pairs).alias("p")).select("p.*")


def scan_landed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A landed raw table read back with its declared types.

    Registers delivered without ``src_line`` get it from the order of their lines."""
    return read_csv_table(spark, raw_path(root, table), table)


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The raw table ``table`` from a CSV file or a folder of them, with its declared types."""
    schema = RAW_SCHEMAS[table]
    number = "src_line" if "src_line" in schema.fieldNames() else None
    return typed_scan(read_landed_text(spark, path, number), schema)


def land_tables(tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Land every table and report the data rows written per table."""
    spark = next(iter(tables.values())).sparkSession
    rows = [(name, land_table(df, root, name)) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, rows_landed bigint")


def manifest(spark: SparkSession, root: str, expected: Sequence[str] = rules.RAW_TABLES) -> DataFrame:
    """One row per expected table: present, landed data rows and size in MiB.

    File sizes come from a ``binaryFile`` listing that never reads file
    contents; rows from reading the landed CSV.  Tables without data files
    are reported as missing, folders not on the list are ignored."""
    base = spark.createDataFrame([(t,) for t in expected], "table_name string")
    try:
        files = (
            spark.read.format("binaryFile").option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.csv").load(f"{root.rstrip('/')}/raw")
            .select("path", "length")
        )
    except AnalysisException:
        files = spark.createDataFrame([], "path string, length bigint")
    table_of = F.regexp_extract(F.col("path"), r"/raw/([^/]+)/[^/]+$", 1)
    sizes = files.groupBy(table_of.alias("table_name")).agg(
        F.count(F.lit(1)).alias("_files"), (F.sum("length") / F.lit(1048576.0)).alias("size_mib")
    )
    landed = [r["table_name"] for r in sizes.where(F.col("_files") > 0).select("table_name").collect()
              if r["table_name"] in expected]
    counts = [(t, read_landed_text(spark, raw_path(root, t)).count()) for t in landed]
    count_df = spark.createDataFrame(counts, "table_name string, row_count bigint")
    out = base.join(sizes, "table_name", "left").join(count_df, "table_name", "left")
    return out.select(
        "table_name",
        F.coalesce(F.col("_files") > 0, F.lit(False)).alias("present"),
        "row_count",
        "size_mib",
    )


def land_event_feed(events: DataFrame, path: str, window_hours: int = 48,
                    after_window: Callable[[], object] = lambda: None) -> int:
    """Land the event feed as Parquet files in arrival order, one append per
    ``window_hours`` window of ``received_at``, so a file-source stream over
    ``path`` sees the windows in the order they arrived.  Each window is a
    range filter on ``received_at``, which Parquet row-group statistics can
    skip.  ``after_window`` is called once a window has landed whole.  Returns
    the number of windows landed."""
    lo, hi = events.agg(F.min("received_at"), F.max("received_at")).first()
    if lo is None:
        return 0
    import datetime as dt
    step = dt.timedelta(hours=window_hours)
    start = dt.datetime(lo.year, lo.month, lo.day)
    n = 0
    while start <= hi:
        end = start + step
        # Bounds are given as text, so the session's time zone does not move them.
        window = events.where((F.col("received_at") >= F.lit(str(start)).cast("timestamp_ntz"))
                              & (F.col("received_at") < F.lit(str(end)).cast("timestamp_ntz")))
        window.write.mode("append").parquet(path)
        after_window()
        start, n = end, n + 1
    return n


# -- reference SQL ------------------------------------------------------------
# What reading the landed event files back gives, stated over the source
# table: text that is empty or a missing-value token becomes null, NaN null.

def _sql_text(c: str) -> str:
    tokens = ", ".join(f"'{t}'" for t in rules.MISSING_TOKENS)
    return f"CASE WHEN {c} = '' OR {c} IN ({tokens}) THEN NULL ELSE {c} END AS {c}"


def _sql_double(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


LANDED_EVENTS_SCAN_SQL = f"""
SELECT {_sql_text('event_id')}, {_sql_text('event_ts')}, {_sql_text('device_id')}, {_sql_text('site_id')},
       {_sql_double('temperature_c')}, {_sql_double('battery_pct')}, {_sql_double('signal_strength')},
       alert_flag, {_sql_text('alert_type')}, received_at, {_sql_text('src_file')}
FROM sensor_events
"""
