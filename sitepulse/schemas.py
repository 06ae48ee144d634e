"""Table schemas, declared once; readers, DDL and tests derive from them."""

from pyspark.sql import types as T

RAW_SITE_MASTER = T.StructType([
    T.StructField("site_id", T.StringType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("site_category", T.StringType()),
    T.StructField("src_line", T.LongType()),
])

RAW_DEVICES = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("site_id", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("install_date", T.StringType()),
    T.StructField("firmware_version", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("src_line", T.LongType()),
])

RAW_SENSOR_EVENTS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_ts", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("site_id", T.StringType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("battery_pct", T.DoubleType()),
    T.StructField("signal_strength", T.DoubleType()),
    T.StructField("alert_flag", T.BooleanType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("src_file", T.StringType()),
])

RAW_SCHEMAS = {
    "site_master": RAW_SITE_MASTER,
    "devices": RAW_DEVICES,
    "sensor_events": RAW_SENSOR_EVENTS,
}

# The nine columns a reading consists of; two rows equal in all of them are
# the same reading delivered twice.
READING_COLUMNS = [f.name for f in RAW_SENSOR_EVENTS.fields[:9]]
READING_DOUBLES = ["temperature_c", "battery_pct", "signal_strength"]

LOAD_STAMP = "_silver_loaded_at"

SILVER_SITES = T.StructType(RAW_SITE_MASTER.fields[:5] + [T.StructField(LOAD_STAMP, T.StringType())])
SILVER_DEVICES = T.StructType(RAW_DEVICES.fields[:6] + [T.StructField(LOAD_STAMP, T.StringType())])
SILVER_EVENTS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("site_id", T.StringType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("battery_pct", T.DoubleType()),
    T.StructField("signal_strength", T.DoubleType()),
    T.StructField("alert_flag", T.BooleanType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("battery_pct_is_null", T.BooleanType()),
    T.StructField("signal_strength_is_invalid", T.BooleanType()),
    T.StructField("event_date", T.StringType()),
    T.StructField("event_hour", T.IntegerType()),
    T.StructField("device_is_inactive", T.BooleanType()),
    T.StructField(LOAD_STAMP, T.StringType()),
])

SILVER_EVENT_COLUMNS = [f.name for f in SILVER_EVENTS.fields]
SILVER_SCHEMAS = {
    "silver_sites": SILVER_SITES,
    "silver_devices": SILVER_DEVICES,
    "silver_sensor_events": SILVER_EVENTS,
}


def without_stamp(schema: T.StructType) -> T.StructType:
    """The schema as the catalog exposes it: without the load stamp."""
    return T.StructType([f for f in schema.fields if f.name != LOAD_STAMP])


def ddl(schema: T.StructType) -> str:
    """Column list for CREATE TABLE, e.g. ``site_id STRING, src_line BIGINT``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
