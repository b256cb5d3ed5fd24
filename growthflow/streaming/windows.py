"""Streaming activity aggregations over event-time windows.

Each window is written once, when the watermark passes its end. Its state is then evicted and late
messages for it are dropped. All state is built by aggregation, which Spark applies partially
before the shuffle, so a hot window, login or repository does not overload a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from growthflow.functions.events import is_contribution
from growthflow.functions.sketches import approx_distinct_logins
from growthflow.functions.times import MINUTE_SECONDS
from growthflow.operators.messages import timed_messages, valid_messages
from growthflow.schemas import (
    EVENT_FIELDS,
    WINDOW_COUNTS,
    WINDOW_KEY,
    WINDOWS,
    TableSpec,
)
from growthflow.streaming.event_time import bounds, with_event_time
from growthflow.streaming.runtime import (
    ROCKSDB_STATE_STORE_SETTING,
    StreamContext,
    stream_setting,
)
from growthflow.timing import WINDOW_SECONDS

_BOUND_COLUMNS = dict.fromkeys(WINDOW_KEY, "timestamp_ntz")
_ACTIVITY_COLUMNS = {**_BOUND_COLUMNS, **dict.fromkeys(WINDOW_COUNTS, "bigint")}

SLIDING_WINDOWS = TableSpec("sliding_windows", _ACTIVITY_COLUMNS, key=WINDOW_KEY)
EXACT_WINDOWS = TableSpec("exact_windows", _ACTIVITY_COLUMNS, key=WINDOW_KEY)
REPO_WINDOWS = TableSpec(
    "repo_windows",
    {
        "repo_name": "string",
        **_BOUND_COLUMNS,
        "contributions": "bigint",
        "contributors": "bigint",
    },
    key=("window_start", "repo_name"),
)

# By default a task falls back to sort-based aggregation at 128 windows, which any backlog reaches.
# Sketches are small, so the threshold can be raised: this many use at most 64 MB.
_SORT_FALLBACK_SETTING = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold",
    "16384",
)


def start_window_activity(
    messages: DataFrame, context: StreamContext
) -> StreamingQuery:
    """Write message counts and approximate distinct logins per tumbling window to ``WINDOWS``."""
    return _start_approx_counts(messages, context, WINDOWS, _window())


def start_sliding_activity(
    messages: DataFrame, context: StreamContext, slide_seconds: int = MINUTE_SECONDS
) -> StreamingQuery:
    """Count messages and estimate distinct logins per sliding window."""
    return _start_approx_counts(
        messages, context, SLIDING_WINDOWS, _window(slide_seconds)
    )


def start_exact_activity(messages: DataFrame, context: StreamContext) -> StreamingQuery:
    """Compute message counts and exact distinct login counts per window.

    The state holds one row per window and login. All rows of a window are emitted in the same
    micro-batch, where a batch aggregation computes the totals.
    """
    watermarked = _with_watermark(timed_messages(messages), context)
    login_counts = watermarked.groupBy(_window(), "actor_login").count()

    def aggregate_closed_windows(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*bounds()).agg(
            F.sum("count").alias("total_events"),
            count("actor_login").alias("unique_active_users"),
        )

    with stream_setting(messages.sparkSession, *ROCKSDB_STATE_STORE_SETTING):
        return context.start_inserting(
            login_counts, EXACT_WINDOWS, aggregate_closed_windows
        )


def start_repo_activity(messages: DataFrame, context: StreamContext) -> StreamingQuery:
    """Count distinct contributions and contributors per repository and window.

    The state has a row for each distinct contribution of an open window.
    """
    contributions = valid_messages(messages).filter(is_contribution())
    deduplicated = (
        _with_watermark(contributions, context)
        .groupBy(_window(), *EVENT_FIELDS)
        .count()
    )

    def aggregate_closed_windows(batch: DataFrame) -> DataFrame:
        return batch.groupBy("repo_name", *bounds()).agg(
            count("*").alias("contributions"),
            count_distinct("actor_login").alias("contributors"),
        )

    with stream_setting(messages.sparkSession, *ROCKSDB_STATE_STORE_SETTING):
        return context.start_inserting(
            deduplicated, REPO_WINDOWS, aggregate_closed_windows
        )


def _start_approx_counts(
    messages: DataFrame, context: StreamContext, target: TableSpec, window: Column
) -> StreamingQuery:
    counts = (
        _with_watermark(timed_messages(messages), context)
        .groupBy(window)
        .agg(
            count("*").alias("total_events"),
            approx_distinct_logins().alias("unique_active_users"),
        )
        .select(*bounds(), *WINDOW_COUNTS)
    )
    with stream_setting(messages.sparkSession, *_SORT_FALLBACK_SETTING):
        return context.start_inserting(counts, target)


def _with_watermark(messages: DataFrame, context: StreamContext) -> DataFrame:
    return with_event_time(context.plausible(messages), context.lateness_seconds)


def _window(slide_seconds: int = WINDOW_SECONDS) -> Column:
    return F.window(
        "event_time", f"{WINDOW_SECONDS} seconds", f"{slide_seconds} seconds"
    )
