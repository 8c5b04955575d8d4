"""Expressions over ``timestamp_ntz`` that are independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` first convert a wall-clock time to the
session time zone, which shifts timestamps around daylight saving transitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import format_string, hour, lit, make_dt_interval


def day_start(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    return day_start(timestamp) + make_dt_interval(lit(0), hour(timestamp))


def hour_dir_name(timestamp: Column) -> Column:
    """Format a timestamp as its hourly output directory name, ``yyyy-MM-dd--HH``."""
    return format_string(
        "%s--%02d", timestamp.cast("date").cast("string"), hour(timestamp)
    )


def micros_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("bigint")
