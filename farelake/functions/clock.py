"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone, which
shifts timestamps that fall in a daylight saving time (DST) gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions import ColumnOrName, as_column

HOURS_PER_WEEK = 168
SECONDS_PER_HOUR = 3600

# Timestamp format used by the weather service, such as 2024-01-05T17:00.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d\z"


def timestamp_ntz_literal(value: date) -> Column:
    """Create a ``timestamp_ntz`` literal from a date or a naive datetime."""
    return F.expr(f"TIMESTAMP_NTZ '{value}'")


def window_start(timestamp: ColumnOrName, duration: str) -> Column:
    """Return the start of the tumbling window containing ``timestamp``, for a duration such as ``"15 minutes"``.

    A time window costs only a few integer operations per row. Spark allows one per
    ``select`` or ``groupBy``, and drops rows with a null timestamp.
    """
    return F.window(timestamp, duration).getField("start")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate ``timestamp`` to the hour. As with :func:`window_start`, rows with a null timestamp are dropped."""
    return window_start(timestamp, "1 hour")


def day_start(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date").cast("timestamp_ntz")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the date of the Monday on or before ``timestamp``."""
    return F.trunc(timestamp, "week")


def month_start(timestamp: ColumnOrName) -> Column:
    return F.trunc(timestamp, "month").cast("timestamp_ntz")


def month_label(timestamp: ColumnOrName) -> Column:
    """Format the month as ``yyyy-MM``, matching the trip file names."""
    return F.substring(as_column(timestamp).cast("date").cast("string"), 1, 7)


def hour_of_week(timestamp: ColumnOrName) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return F.weekday(timestamp) * 24 + F.hour(timestamp)


def is_weekend(timestamp: ColumnOrName) -> Column:
    return F.weekday(timestamp) >= 5


def add_hours(timestamp: ColumnOrName, hours: Column | int) -> Column:
    return as_column(timestamp) + F.expr("INTERVAL 1 HOUR") * hours


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (as_column(end) - as_column(start)).cast("bigint")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the hours from ``start`` to ``end``, rounded down."""
    return F.floor(seconds_between(start, end) / SECONDS_PER_HOUR)


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the minutes from ``start`` to ``end``, including the fractional part."""
    microseconds = F.call_function(
        "div", as_column(end) - as_column(start), F.expr("INTERVAL 1 MICROSECOND")
    )
    return microseconds / 60_000_000


def parse_time_label(label: ColumnOrName) -> Column:
    """Parse ``label`` as a timestamp, returning null if it is invalid or does not match ``TIMESTAMP_PATTERN``."""
    label = as_column(label)
    return F.when(label.rlike(TIMESTAMP_PATTERN), label.try_cast("timestamp_ntz"))


def to_gmt(timestamp: ColumnOrName, time_zone: str) -> Column:
    """Convert local time to GMT. Timestamps in a DST gap or overlap use the offset from before the transition."""
    return F.convert_timezone(F.lit(time_zone), F.lit("UTC"), timestamp)


def from_gmt(timestamp: ColumnOrName, time_zone: str) -> Column:
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), timestamp)
