"""Strict parsing of time and date text into zone-free values.

A reading time is valid only when written exactly ``yyyy-MM-dd HH:mm:ss`` or
``yyyy-MM-dd`` (midnight) and naming a real calendar time.  The result is a
``timestamp_ntz`` that never depends on the session time zone (the data spans
a daylight-saving change in many zones).
"""

from pyspark.sql import Column, functions as F

# yyyy-MM-dd with an optional ' HH:mm:ss'; \z anchors at the very end.
TS_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}):(\d{2}))?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_strict_ts(c) -> Column:
    """Text -> timestamp_ntz, or null when the text is not a valid time.

    One regular expression checks the layout; ``try_cast`` to
    ``timestamp_ntz`` then rejects impossible dates and times (day 32,
    hour 25, 30 February) without consulting the session time zone."""
    c = _col(c)
    return F.when(c.rlike(TS_PATTERN), c.try_cast("timestamp_ntz"))


def parse_strict_date_text(c) -> Column:
    """Text -> 'yyyy-MM-dd' text, or null when it is not a valid date.

    Accepts ``yyyy-MM-dd`` optionally followed by `` HH:mm:ss``.
    """
    return F.to_date(parse_strict_ts(c)).cast("string")
