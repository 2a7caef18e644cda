"""Time expressions that do not depend on the session time zone.

All arithmetic goes through epoch microseconds, so a deadline, a UTC day or a UTC
hour means the same on any cluster whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def plus_seconds(ts: Column, seconds: float) -> Column:
    """``ts`` shifted by a whole or fractional number of seconds."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(round(seconds * MICROS_PER_SECOND))))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """``ts`` truncated to the start of its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def day_end(day: Column) -> Column:
    """Midnight (UTC) after a date, as a timestamp."""
    return F.timestamp_micros((F.unix_date(day).cast("long") + 1) * F.lit(MICROS_PER_DAY))


def millis_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole milliseconds (floor)."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000)).cast("long")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def to_utc_micros(value: dt.datetime | str) -> int:
    """Epoch microseconds of a datetime or ISO string; naive values are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def ts_literal(value: dt.datetime | str | None) -> Column | None:
    """A timestamp literal for an evaluation time, or None for finished input."""
    if value is None:
        return None
    return F.timestamp_micros(F.lit(to_utc_micros(value)))
