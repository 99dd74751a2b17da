"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    timestamp_micros,
    unix_micros,
    weekday,
    window,
)

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
TEN_MINUTES = timedelta(minutes=10)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. ``lit`` alone would tie the value to a time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{duration // MICROSECOND} microseconds"


def window_start(
    duration: timedelta = TEN_MINUTES, time_col: str = "event_time"
) -> Column:
    """Return the start of the tumbling window containing ``time_col``. Rows with a null timestamp are dropped."""
    return window(time_col, format_interval(duration))["start"]


def intervals_between(
    start: Column, end: Column, interval: timedelta = MICROSECOND
) -> Column:
    """Return the number of whole intervals from ``start`` to ``end``."""
    return call_function("div", end - start, lit(interval))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return intervals_between(start, end) / 1e6


def intervals_since_epoch(
    timestamp: Column, interval: timedelta = MICROSECOND
) -> Column:
    """Return the number of whole intervals since 1970-01-01, ignoring time zones."""
    return intervals_between(timestamp_ntz_lit(_EPOCH), timestamp, interval)


def to_instant(timestamp: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as a UTC instant, since watermarks accept only instants."""
    return timestamp_micros(intervals_since_epoch(timestamp))


def from_instant(instant: Column) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC. Inverse of :func:`to_instant`."""
    return timestamp_ntz_lit(_EPOCH) + lit(MICROSECOND) * unix_micros(instant)


def date_of(time_col: str = "event_time") -> Column:
    """Extract the date from a ``timestamp_ntz`` column."""
    return col(time_col).cast("date")


def is_weekend(timestamp: Column | str) -> Column:
    """Check whether the timestamp falls on a Saturday or Sunday."""
    return weekday(timestamp) >= 5
