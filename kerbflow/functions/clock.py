"""UTC calendar arithmetic on microseconds since the epoch.

Integer arithmetic is exact, needs no time zone lookup and is much cheaper than ``date_trunc``.
All durations are in microseconds, e.g. ``5 * MINUTE``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    date_sub,
    get,
    lit,
    pmod,
    regexp_extract_all,
    timestamp_micros,
    unix_micros,
)

MICROSECOND = 1
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Output format and accepted input pattern for timestamps in CSV files and messages.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?"


def floor_div(value: Column, divisor: int | Column) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def timestamp_literal(micros: int) -> Column:
    """Build a timestamp literal, avoiding the local time zone conversion of a ``datetime``."""
    return timestamp_micros(lit(micros))


def is_in_time_range(column: str, start_micros: int, end_micros: int) -> Column:
    """Check whether a timestamp is in the inclusive range. Supports predicate pushdown."""
    return col(column).between(
        timestamp_literal(start_micros), timestamp_literal(end_micros)
    )


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def shift(timestamp: Column | str, offset: int | Column) -> Column:
    """Add ``offset`` microseconds to ``timestamp``. The offset may be negative."""
    return timestamp_micros(unix_micros(timestamp) + offset)


def period_index(timestamp: Column | str, period: int) -> Column:
    """Return the number of whole periods between the epoch and ``timestamp``."""
    return floor_div(unix_micros(timestamp), period)


def period_offset(timestamp: Column | str, period: int | Column) -> Column:
    """Return the offset of ``timestamp`` within its epoch-aligned period."""
    return pmod(unix_micros(timestamp), lit(period))


def period_start(timestamp: Column | str, period: int | Column) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned period."""
    return shift(timestamp, -period_offset(timestamp, period))


def ceil_to_period(timestamp: Column | str, period: int) -> Column:
    """Return the first period boundary at or after ``timestamp``."""
    return period_start(shift(timestamp, period - MICROSECOND), period)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return floor_div(period_offset(timestamp, DAY), HOUR).cast("int")


def weekday(timestamp: Column | str) -> Column:
    """Return the UTC day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(utc_date(timestamp)) + 1


def is_working_day(timestamp: Column | str) -> Column:
    """Check whether ``timestamp`` falls on Monday to Friday in UTC."""
    return weekday(timestamp) <= 5


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week containing ``timestamp``."""
    return date_sub(utc_date(timestamp), weekday(timestamp) - 1)


def time_slot_columns(timestamp: Column | str) -> dict[str, Column]:
    """Return the day type and hour of day columns used to group hours with comparable traffic."""
    return {
        "working_day": is_working_day(timestamp),
        "hour_of_day": hour_of_day(timestamp),
    }


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with up to six fractional digits; return null if invalid."""
    matches = regexp_extract_all(text, lit(rf"\A{TIMESTAMP_PATTERN}\z"), 0)
    return get(matches, 0).try_cast("timestamp")
