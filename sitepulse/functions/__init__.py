"""Column expressions built from Spark's JVM-side functions only."""

from sitepulse.functions.text import strip_ws, title_case, trim_lower
from sitepulse.functions.numeric import (
    scaled_long,
    mean_half_up,
    mean_from_sums,
    mean_half_even,
    ratio_half_up,
    ratio_half_even,
    nan_to_null,
)
from sitepulse.functions.times import parse_strict_ts, parse_strict_date_text

__all__ = [
    "strip_ws",
    "title_case",
    "trim_lower",
    "scaled_long",
    "mean_half_up",
    "mean_from_sums", "mean_half_even",
    "ratio_half_up",
    "ratio_half_even",
    "nan_to_null",
    "parse_strict_ts",
    "parse_strict_date_text",
]
