"""Event time and watermarks for closing windows and evicting state.

Spark's watermark starts at the Unix epoch, so it drops events at or before the epoch as late, even
in the first batch. Zero timestamps do occur, so event time is shifted forward by 2,000 years. Stored
timestamps are unaffected, but query progress reports a watermark in 2025 as one in 4025.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from growthflow.functions.times import (
    DAY_SECONDS,
    add_seconds,
    to_timestamp_ltz,
    to_timestamp_ntz,
)

_DAYS_IN_400_YEARS = 146_097
_TIME_SHIFT_SECONDS = 5 * _DAYS_IN_400_YEARS * DAY_SECONDS


def with_event_time(
    df: DataFrame, lateness_seconds: int, time_col: str = "event_created_at"
) -> DataFrame:
    """Add the shifted ``time_col`` as ``event_time``, with a ``lateness_seconds`` watermark delay."""
    event_time = to_timestamp_ltz(add_seconds(col(time_col), _TIME_SHIFT_SECONDS))
    shifted_df = df.withColumn("event_time", event_time)
    return shifted_df.withWatermark("event_time", f"{lateness_seconds} seconds")


def bounds(window_col: str = "window", name: str = "window") -> list[Column]:
    """Return an ``event_time`` window's unshifted UTC bounds as ``NAME_start`` and ``NAME_end``."""
    return [
        add_seconds(
            to_timestamp_ntz(col(window_col)[bound]), -_TIME_SHIFT_SECONDS
        ).alias(f"{name}_{bound}")
        for bound in ("start", "end")
    ]
