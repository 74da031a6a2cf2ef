"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def epoch_micros(timestamp: datetime) -> int:
    """Convert a datetime to microseconds since the epoch."""
    return (timestamp.astimezone(UTC) - datetime.fromtimestamp(0, UTC)) // MICROSECOND


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size ``width`` containing a timestamp."""
    micros = unix_micros(timestamp)
    width_micros = lit(width // MICROSECOND)
    return call_function("div", micros - pmod(micros, width_micros), width_micros)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` as a fractional number of the given unit."""
    return (unix_micros(end) - unix_micros(start)) / (unit // MICROSECOND)


def exceeds_gap(start: Column | str, end: Column | str, gap: timedelta) -> Column:
    """Check whether ``end`` is more than ``gap`` after ``start``, with microsecond precision."""
    return unix_micros(end) - unix_micros(start) > gap // MICROSECOND


def descending_time_key(timestamp: Column | str) -> Column:
    """Return a latest-first sort key for mixed-direction ordering in ``min(struct(...))``."""
    return -unix_micros(timestamp)
