"""Republishing a catalog, exact CSV text, and defects on rows without readings."""

from __future__ import annotations

from sitepulse import jobs
from sitepulse.operators.perturb import inject_defects
from sitepulse.sources.sinks import replace_csv


def test_catalog_shows_the_latest_tables(spark, sf001, sf0001):
    jobs.catalog_publish(spark, sf001)
    rows = {r.object_name: r.row_count for r in jobs.catalog_publish(spark, sf0001).collect()}
    assert rows["silver_devices"] == jobs.silver_devices(spark, sf0001).count()


def test_csv_keeps_quotes_and_backslashes(spark, scratch_dir):
    values = ['say "hi"', "back\\slash", 'both \\" of them', "a,b", "line\nbreak", '"']
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    replace_csv(rows, f"{scratch_dir}/csv")
    got = spark.read.csv(f"{scratch_dir}/csv", header=True, multiLine=True, escape='"').collect()
    assert {int(r.i): r.v for r in got} == dict(enumerate(values))


def test_no_defects_where_nothing_can_change(spark):
    rows = spark.createDataFrame([(1, None, 999.0), (2, None, 999.0)], "event_id int, battery_pct double, signal_strength double")
    assert inject_defects(rows, seed=1).count() == 2
