"""UTC date and time expressions that do not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelftrack.functions.numbers import floor_div

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_MICROS_PER_SECOND = 1_000_000


def time_slot(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of a timestamp's ``seconds``-long time bucket, counted from the epoch."""
    return floor_div(F.unix_micros(timestamp), seconds * _MICROS_PER_SECOND)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_seconds(time_slot(timestamp, HOUR) * HOUR)


def utc_midnight(day: Column | str) -> Column:
    """Convert a date to a timestamp at 00:00 UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * DAY)


def exceeds_time_gap(end: Column | str, start: Column | str, seconds: int) -> Column:
    """Check whether ``end`` is more than ``seconds`` after ``start``, at microsecond precision."""
    return F.unix_micros(end) - F.unix_micros(start) > seconds * _MICROS_PER_SECOND


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))
