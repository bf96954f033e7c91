"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, hour, lit, make_dt_interval, weekday

# Reader and writer option that preserves microseconds in text formats; the default truncates to milliseconds.
MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the exact seconds since the Unix epoch."""
    return seconds_between(lit("1970-01-01").cast("timestamp_ntz"), timestamp)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(timestamp)
    )


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    day = timestamp.cast("date")
    return date_sub(day, weekday(day))
