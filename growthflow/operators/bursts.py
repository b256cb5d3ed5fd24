"""Burst detection: gap-based sessionization of non-bot events per repository."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lag,
    sequence,
    struct,
    when,
)

from growthflow.functions.events import is_bot, is_placeholder
from growthflow.functions.times import add_seconds, time_bucket_index
from growthflow.timing import SESSION_GAP_SECONDS

# Maximum number of a repository's time slots sorted in one window partition.
_BLOCK_SLOTS = 512


def bursts(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, min_events: int = 3
) -> DataFrame:
    """Sessionize each repository's non-bot events into bursts and find each burst's top user."""
    event_time = col("event_created_at")
    slot_activity = (
        events.withColumn("slot", time_bucket_index(event_time, gap_seconds))
        .filter(~is_placeholder() & ~is_bot())
        # Otherwise the join would infer this null filter on one side only, preventing scan reuse.
        .filter(col("slot").isNotNull() & col("repo_name").isNotNull())
        .groupBy("repo_name", "slot", "actor_login")
        .agg(
            count("*").alias("events"),
            F.min(event_time).alias("first"),
            F.max(event_time).alias("last"),
        )
    )
    top_login = F.min(struct(-col("events"), "actor_login"))["actor_login"]
    return (
        slot_activity.join(
            _burst_slots(slot_activity, gap_seconds, min_events), ["repo_name", "slot"]
        )
        .groupBy("repo_name", "run", "actor_login")
        .agg(*_span_aggregates())
        .groupBy("repo_name", "run")
        .agg(
            F.min("first").alias("burst_start"),
            F.max("last").alias("burst_end"),
            F.sum("events").alias("events"),
            count("*").alias("users"),
            top_login.alias("top_login"),
            F.max("events").alias("top_login_events"),
        )
        .drop("run")
    )


def _span_aggregates() -> list[Column]:
    return [
        F.sum("events").alias("events"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    ]


def _burst_slots(
    slot_activity: DataFrame, gap_seconds: int, min_events: int
) -> DataFrame:
    """Return the time slots that belong to a burst, with the burst's start time as ``run``.

    The slot width equals the session gap, so events in one slot always share a session. Slots
    are first merged within each block. Only sessions at a block boundary are then merged across
    the whole repository.
    """
    start_time = col("first")
    first_slot, last_slot = (
        time_bucket_index(col(bound), gap_seconds) for bound in ("first", "last")
    )
    at_boundary = _block(first_slot - 1) != _block(last_slot + 1)
    is_burst = col("events") >= min_events
    slots = slot_activity.groupBy("repo_name", "slot").agg(*_span_aggregates())
    block_sessions = _merge_spans(slots, _block(first_slot), gap_seconds).filter(
        is_burst | at_boundary
    )
    sessions = _merge_spans(
        block_sessions, when(~at_boundary, start_time), gap_seconds
    ).filter(is_burst)
    covered_slots = explode(sequence(first_slot, last_slot))
    return sessions.select(
        "repo_name", covered_slots.alias("slot"), start_time.alias("run")
    )


def _block(slot: Column) -> Column:
    return floor(slot / _BLOCK_SLOTS)


def _merge_spans(spans: DataFrame, block: Column, gap_seconds: int) -> DataFrame:
    """Merge time spans at most ``gap_seconds`` apart within each repository and block."""
    block_window = Window.partitionBy("repo_name", "block").orderBy("first")
    is_new_session = col("first") > add_seconds(
        lag("last").over(block_window), gap_seconds
    )
    return (
        spans.withColumn("block", block)
        .withColumn("resumes", is_new_session)
        .withColumn("run", count_if("resumes").over(block_window))
        .groupBy("repo_name", "block", "run")
        .agg(*_span_aggregates())
    )
