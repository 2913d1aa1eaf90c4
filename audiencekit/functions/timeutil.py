"""UTC calendar arithmetic that does not depend on the session time zone.

Spark's ``hour``, ``to_date`` and ``dayofweek`` read the session time zone.
The jobs here promise UTC results whatever the caller's session says, so they
work from epoch microseconds instead.  Every helper is a plain arithmetic
expression and stays inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Default as-of time of the event tables: 2024-04-01 00:00 UTC.
DEFAULT_AS_OF = datetime(2024, 4, 1, tzinfo=timezone.utc)
# Event period of the event tables: [2024-01-01, 2024-04-01) UTC.
PERIOD_START = datetime(2024, 1, 1, tzinfo=timezone.utc)
PERIOD_END = DEFAULT_AS_OF


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(dt: datetime) -> int:
    """Microseconds since the epoch of an aware (or UTC-naive) datetime."""
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    delta = dt - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def epoch_day(d: date) -> int:
    """Days since 1970-01-01 of a calendar date."""
    return (d - date(1970, 1, 1)).days


def ts_lit(dt: datetime) -> Column:
    """A timestamp literal, exact to the microsecond and zone-free."""
    return F.timestamp_micros(F.lit(epoch_micros(dt)))


def date_lit(d: date) -> Column:
    return F.date_from_unix_date(F.lit(epoch_day(d)))


def micros(c: Column | str) -> Column:
    return F.unix_micros(_col(c))


def whole_seconds(c: Column | str) -> Column:
    """Whole epoch seconds, rounded down (like ``unix_timestamp``)."""
    return F.floor(F.unix_micros(_col(c)) / F.lit(MICROS_PER_SECOND))


def utc_day_number(c: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC date of a timestamp."""
    return F.floor(F.unix_micros(_col(c)) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_day_number(c))


def utc_hour(c: Column | str) -> Column:
    """UTC hour of day, 0-23."""
    return F.pmod(F.floor(F.unix_micros(_col(c)) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def iso_weekday_of_day_number(day: Column) -> Column:
    """ISO weekday (1 = Monday ... 7 = Sunday) of a day number; 1970-01-01 was a Thursday."""
    return (F.pmod(day + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def utc_weekday(c: Column | str) -> Column:
    return iso_weekday_of_day_number(utc_day_number(c))


def utc_week_start(c: Column | str) -> Column:
    """Monday (UTC) of the week holding a timestamp."""
    day = utc_day_number(c)
    return F.date_from_unix_date((day - F.pmod(day + F.lit(3), F.lit(7))).cast("int"))


def date_start_micros(d: Column | str) -> Column:
    """Epoch microseconds of the UTC midnight that starts a date."""
    return F.unix_date(_col(d)).cast("long") * F.lit(MICROS_PER_DAY)


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """(later - earlier) in hours, from exact microseconds."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_HOUR))


def in_period(c: Column | str, start: datetime = PERIOD_START, end: datetime = PERIOD_END) -> Column:
    """start <= ts < end, compared as epoch microseconds."""
    m = F.unix_micros(_col(c))
    return (m >= F.lit(epoch_micros(start))) & (m < F.lit(epoch_micros(end)))
