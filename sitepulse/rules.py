"""Default cleaning rules: allowed values, valid ranges and time layouts.

Every operator takes these as parameters; the values here are the defaults the
silver tables are defined with.
"""

# Allowed site categories; anything else becomes 'unknown'.
SITE_CATEGORIES = ("warehouse", "office", "retail")

# Allowed device types; anything else becomes 'unknown'.
DEVICE_TYPES = ("camera", "temperature_sensor", "motion_sensor", "gateway")

# Allowed device statuses; anything else becomes 'unknown'.
DEVICE_STATUSES = ("active", "inactive", "maintenance")

# Allowed alert types; anything else becomes null.
ALERT_TYPES = ("battery_low", "temp_high", "offline", "motion_detected")

# Alert types that count as critical in the daily KPIs.
CRITICAL_ALERT_TYPES = ("temp_high", "offline")

# Valid radio signal range in dBm, both bounds inclusive.
SIGNAL_RANGE = (-120.0, -20.0)

# Temperature clamp range in degrees Celsius.
TEMPERATURE_RANGE = (-50.0, 100.0)

# Sentinel values some radios send instead of a signal reading.
SIGNAL_SENTINELS = (999.0, -999.0, 0.0)

# Text tokens that mean "missing" in landed CSV files.
MISSING_TOKENS = ("NA", "N/A", "NULL", "null", "None", "NaN", "nan")

# Anomaly thresholds: critical alerts above 1.5x their mean give HIGH, alerts
# above 1.3x their mean give MEDIUM.  Stored as integer ratios so comparisons
# are exact.
HIGH_RATIO = (3, 2)
MEDIUM_RATIO = (13, 10)

# Decimal places the readings carry at most; means are computed exactly at
# this scale before rounding.
READING_SCALE = 3

RAW_TABLES = ("site_master", "devices", "sensor_events")
