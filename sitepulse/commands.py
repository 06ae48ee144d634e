"""Run single stages of the daily pipeline from the command line.

    python -m sitepulse bronze s3a://bucket/raw s3a://bucket/facility

The stages are bronze, silver, gold and dashboard, in this order.  Each reads
only what earlier ones left under the output root and replaces its own outputs.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sitepulse import session
from sitepulse.plans import pipeline
from sitepulse.sources import read_raw_tables, sinks


def run_command(spark: SparkSession, stage: str, source_dir: str, root: str) -> tuple[int, DataFrame | None]:
    """Exit status and report (output_name, rows_written) of one stage.

    If an input is missing, all missing ones are named on standard error, the
    status is 1 and nothing is written."""
    source_dir, root = source_dir.rstrip("/"), root.rstrip("/")
    inputs = pipeline.stage_inputs(stage, source_dir, root)
    missing = [" or ".join(i) for i in inputs if all(sinks.read_if_written(spark, p, "c int") is None for p in i)]
    if missing:
        print(f"{stage}: missing input: " + ", ".join(missing), file=sys.stderr)
        return 1, None
    raw = read_raw_tables(spark, source_dir) if stage == "bronze" else None
    return 0, pipeline.run_stage(spark, stage, root, raw)


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sitepulse", description="Run one stage of the daily pipeline.")
    parser.add_argument("stage", choices=pipeline.STAGES)
    parser.add_argument("source_dir", help="folder of the raw tables")
    parser.add_argument("root", help="output root, shared by all stages")
    args = parser.parse_args(argv)
    spark = session.apply(SparkSession.builder.appName(f"sitepulse-{args.stage}")).getOrCreate()
    status, report = run_command(spark, args.stage, args.source_dir, args.root)
    for row in report.collect() if report is not None else ():
        print(f"{row.output_name}\t{row.rows_written}")
    return status
