"""Date and time helpers for naive UTC timestamps, independent of the session time zone."""

from __future__ import annotations

import calendar
import string
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from natledger.functions import ColumnOrName, as_column

# Month abbreviations used by syslog.
MONTH_NAMES = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"

# Placeholder for timestamps whose year is not yet known; a leap year so that Feb 29 is valid.
LEAP_YEAR = 2000

EPOCH = datetime(1970, 1, 1)
ISO_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min)


def end_of_day(day: date) -> datetime:
    """Return the last microsecond of a day."""
    return datetime.combine(day, time.max)


def subtract_months(day: date, months: int) -> date:
    """Subtract months from a date, clamping to the last day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def to_naive_utc(value: datetime) -> datetime:
    """Convert a datetime to naive UTC, as stored in the tables. Naive input is assumed to be UTC."""
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def timestamp_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal in UTC."""
    return F.lit(to_naive_utc(value).isoformat(" ")).cast("timestamp_ntz")


def event_date_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def month_of(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(event_date_of(timestamp), "month")


def format_month_partition(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as a month partition value such as ``2024_03``."""
    return F.date_format(event_date_of(timestamp), "yyyy_MM")


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``. ``date_format`` would shift times in a session-zone DST gap."""
    return F.substring(as_column(timestamp).cast("string"), 1, 19)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("long")


def time_bucket_index(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from a midnight origin."""
    return F.floor(
        seconds_between(timestamp_lit(datetime.min), timestamp) / bucket_seconds
    )


def parse_syslog_timestamp(
    year: int, month_name: Column, day: Column, time_of_day: Column
) -> Column:
    """Build a timestamp from a year and syslog fields (``Mar``, ``5``, ``09:15:02``); null if invalid."""
    month_lower = F.translate(
        month_name, string.ascii_uppercase, string.ascii_lowercase
    )
    month = F.find_in_set(month_lower, F.lit(MONTH_NAMES))
    hour, minute, second = (
        F.substring(time_of_day, start, 2).cast("int") for start in (1, 4, 7)
    )
    # Spark would roll second 60 over to the next minute.
    return F.when(
        second < 60,
        F.try_make_timestamp_ntz(
            F.lit(year), month, day.cast("int"), hour, minute, second
        ),
    )


def replace_year(timestamp: Column, year: Column) -> Column:
    """Replace a timestamp's year, keeping its month, day and time of day."""
    return timestamp + F.make_ym_interval(year - F.year(timestamp))


def latest_occurrence(timestamp: Column, upper_bound: Column) -> Column:
    """Move a ``LEAP_YEAR`` timestamp to the latest year in which it occurs by ``upper_bound``."""
    is_after_bound = timestamp > replace_year(upper_bound, F.lit(LEAP_YEAR))
    year = F.year(upper_bound) - is_after_bound.cast("int")
    candidate_leap_year = year - year % 4
    is_non_leap_century = (candidate_leap_year % 100 == 0) & (
        candidate_leap_year % 400 != 0
    )
    leap_year = candidate_leap_year - 4 * is_non_leap_century.cast("int")
    is_leap_day = (F.month(timestamp) == 2) & (F.dayofmonth(timestamp) == 29)
    return replace_year(timestamp, F.when(is_leap_day, leap_year).otherwise(year))


def convert_between_zones(timestamp: Column, source_tz: str, target_tz: str) -> Column:
    """Convert a wall-clock timestamp from one time zone to another.

    Avoids ``convert_timezone``, which looks up both zones for every row.
    """
    if source_tz == target_tz:
        return timestamp
    seconds = seconds_between(timestamp_lit(EPOCH), timestamp)
    converted = F.from_utc_timestamp(
        F.to_utc_timestamp(F.timestamp_seconds(seconds), source_tz), target_tz
    )
    return timestamp + (F.unix_seconds(converted) - seconds) * timedelta(seconds=1)


def to_utc_ntz(instant: ColumnOrName) -> Column:
    """Convert a zone-aware timestamp to a UTC ``timestamp_ntz``, as stored in the tables."""
    return timestamp_lit(EPOCH) + F.unix_micros(instant) * timedelta(microseconds=1)
