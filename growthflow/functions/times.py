"""Expressions for UTC ``timestamp_ntz`` values that are independent of the session time zone.

Several built-in functions (``date_trunc``, ``date_format``, ``timestamp_diff`` and casts to
``timestamp``) convert timezone-naive values through the session time zone, which shifts times
that fall in a daylight saving gap. The expressions here use interval arithmetic instead.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    hour,
    left,
    length,
    lit,
    make_dt_interval,
    right,
    rpad,
    substring_index,
    timestamp_add,
    timestamp_micros,
    to_date,
    trunc,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
MINUTE_SECONDS = 60
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

_EPOCH = "1970-01-01"
_FIRST_DAY = "0001-01-01"

# ISO-8601 date and time, with optional fractional seconds and an optional Z or offset.
_EVENT_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?\z"
# Year, month and day; leading zeros are optional in month and day.
_DATE = r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"


def timestamp_ntz_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from a string such as ``"2025-08-01 12:00:00"``."""
    return lit(text).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed microseconds between two ``timestamp_ntz`` values."""
    return call_function("div", end - start, expr("INTERVAL '0.000001' SECOND"))


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    """Add whole seconds to a ``timestamp_ntz`` value."""
    return timestamp_add("SECOND", lit(seconds), timestamp)


def to_timestamp_ltz(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp_ltz``, the only type watermarks accept."""
    return timestamp_micros(micros_between(timestamp_ntz_literal(_EPOCH), timestamp))


def to_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp_ltz`` to a UTC ``timestamp_ntz``."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), timestamp_ntz_literal(_EPOCH)
    )


def time_bucket_index(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the sequential index of the midnight-aligned time bucket containing a timestamp."""
    elapsed = timestamp - timestamp_ntz_literal(_FIRST_DAY)
    return call_function("div", elapsed, make_dt_interval(secs=lit(bucket_seconds)))


def time_bucket_start(bucket_index: Column, bucket_seconds: int) -> Column:
    """Return the start timestamp of a bucket from :func:`time_bucket_index`."""
    return add_seconds(timestamp_ntz_literal(_FIRST_DAY), bucket_index * bucket_seconds)


def floor_time(timestamp: Column, bucket_seconds: int) -> Column:
    """Round a timestamp down to the start of its time bucket."""
    return time_bucket_start(
        time_bucket_index(timestamp, bucket_seconds), bucket_seconds
    )


def month_start(timestamp: str | Column) -> Column:
    """Return the first day of the month for a ``timestamp_ntz`` value."""
    return trunc(to_date(timestamp), "month")


def hour_to_angle(timestamp: Column) -> Column:
    """Encode the hour of day as an angle in radians, so that 23:00 and 00:00 are adjacent."""
    return hour(timestamp) * (math.tau / 24)


def parse_event_time(text: Column) -> Column:
    """Parse an ISO-8601 string as a UTC ``timestamp_ntz``; return null if malformed or invalid."""
    offset = right(text, lit(6))
    has_offset = offset.startswith("+") | offset.startswith("-")
    local_time = left(text, length(text) - 6).try_cast("timestamp_ntz")
    utc_time = (
        when(
            text.endswith("Z"), substring_index(text, "Z", 1).try_cast("timestamp_ntz")
        )
        .when(has_offset, local_time - offset.try_cast("interval hour to minute"))
        .otherwise(text.try_cast("timestamp_ntz"))
    )
    return when(text.rlike(_EVENT_TIME), utc_time)


def parse_date(text: Column) -> Column:
    """Parse a year-month-day string; return null for extra characters or an invalid date."""
    return when(text.rlike(_DATE), text.try_cast("date"))


def format_timestamp(timestamp: Column) -> Column:
    """Format as ``YYYY-MM-DD HH:MM:SS``, appending six-digit microseconds only if nonzero."""
    text = timestamp.cast("string")
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)
