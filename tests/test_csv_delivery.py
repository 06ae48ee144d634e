"""Raw tables delivered as CSV, by whatever columns and files they come in."""

from __future__ import annotations

import pathlib

from sitepulse import commands, jobs
from sitepulse.plans import pipeline
from sitepulse.sources import landing, read_raw_tables


def _write(folder: str, files: dict[str, str]) -> None:
    for name, text in files.items():
        path = pathlib.Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)


# Made-up deliveries without line numbers.
PLAIN = {
    "site_master.csv": "site_id,site_name,city,region,site_category\n"
    + "S1,First,Pune,West,office\nS2,\"Two\nlines, one name\",Pune,West,retail\nS1,Later,Pune,West,retail\n",
    "devices.csv": "device_id,site_id,device_type,install_date,firmware_version,status\n"
    + "D1,S1,camera,2023-01-01,v1,active\nD2,S2,gateway,2023-01-01,v1,active\nD1,S2,camera,2023-01-01,v2,inactive\n",
    "sensor_events.csv": "event_id,event_ts,device_id,site_id,temperature_c,battery_pct,signal_strength,alert_flag,alert_type\n"
    + "E1,2024-01-08 10:00:00,D1,S1,21.5,,-60.0,True,offline\nE2,2024-01-08 11:00:00,D2,S2,20.0,50.0,-999,False,\n",
}


def test_registers_without_line_numbers_keep_file_order(spark, scratch_dir):
    _write(scratch_dir, PLAIN)
    sites = {r.site_id: r.site_name for r in jobs.silver_sites(spark, scratch_dir).collect()}
    assert sites == {"S1": "First", "S2": "Two\nlines, one name"}
    devices = {r.device_id: (r.site_id, r.firmware_version) for r in jobs.silver_devices(spark, scratch_dir).collect()}
    assert devices == {"D1": ("S2", "v2"), "D2": ("S2", "v1")}
    events = {r.event_id: r for r in jobs.silver_sensor_events(spark, scratch_dir).collect()}
    assert events["E1"].battery_pct == 50.0 and events["E1"].device_is_inactive and events["E2"].signal_strength is None


def test_files_with_other_column_orders_bind_by_name(spark, scratch_dir):
    folder = landing.raw_path(scratch_dir, "devices")
    _write(folder, {
        "part 1.csv": "device_id,site_id,status\nD1,S1,active\nD2,S1,active\n",
        "part 2.csv": "status,device_id,extra\ninactive,D1,x\n",
        "part 3.csv": "site_id,status,device_id\nS3,maintenance,D1\nS3,active,D3\n",
    })
    rows = landing.scan_landed(spark, scratch_dir, "devices").orderBy("src_line").collect()
    assert [(r.device_id, r.site_id, r.status) for r in rows] == [
        ("D1", "S1", "active"), ("D2", "S1", "active"), ("D1", None, "inactive"), ("D1", "S3", "maintenance"), ("D3", "S3", "active")]


def test_stages_run_from_plain_csv(spark, scratch_dir):
    _write(f"{scratch_dir}/in", PLAIN)
    for stage in pipeline.STAGES:
        status, report = commands.run_command(spark, stage, f"{scratch_dir}/in", f"{scratch_dir}/out")
        assert status == 0 and report.count() > 0
    silver = pipeline.read_silver(spark, f"{scratch_dir}/out/silver")
    assert {r.site_name for r in silver["silver_sites"].collect()} == {"First", "Two\nlines, one name"}


def test_landing_an_empty_table_counts_no_rows(spark, sf0001, scratch_dir):
    events = read_raw_tables(spark, sf0001).events
    assert landing.land_table(events.limit(0), scratch_dir, "sensor_events") == 0
    assert landing.scan_landed(spark, scratch_dir, "sensor_events").count() == 0
    assert landing.land_table(events, scratch_dir, "sensor_events") == events.count()
