"""Streaming sessionization: group each user's events into sessions by inactivity gap."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, session_window
from pyspark.sql.streaming import StreamingQuery

from growthflow.functions.events import is_bot
from growthflow.operators.messages import valid_messages
from growthflow.schemas import EVENT_FIELDS, TableSpec
from growthflow.streaming.event_time import bounds, with_event_time
from growthflow.streaming.runtime import (
    ROCKSDB_STATE_STORE_SETTING,
    StreamContext,
    stream_setting,
)
from growthflow.timing import SESSION_GAP_SECONDS

SESSIONS = TableSpec(
    "activity_sessions",
    {
        "actor_login": "string",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "events": "bigint",
    },
    key=("session_start", "actor_login"),
)

# Merges a login's events into sessions before the shuffle, which limits skew from hot logins.
_LOCAL_MERGE_CONF = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def start_sessions(
    messages: DataFrame,
    context: StreamContext,
    pause_seconds: int = SESSION_GAP_SECONDS,
    min_events: int = 2,
) -> StreamingQuery:
    """Write the closed sessions of non-bot logins, counting duplicate messages once."""
    non_bot_messages = context.plausible(valid_messages(messages)).filter(~is_bot())
    watermarked = with_event_time(non_bot_messages, context.lateness_seconds)
    # Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle.
    deduplicated = watermarked.groupBy(*EVENT_FIELDS, "event_time").count()
    sessions = (
        deduplicated.groupBy(
            "actor_login", session_window("event_time", f"{pause_seconds} seconds")
        )
        .agg(count("*").alias("events"))
        .filter(col("events") >= min_events)
        .select("actor_login", *bounds("session_window", name="session"), "events")
    )
    spark = messages.sparkSession
    with stream_setting(spark, _LOCAL_MERGE_CONF, "true"), stream_setting(
        spark, *ROCKSDB_STATE_STORE_SETTING
    ):
        return context.start_inserting(sessions, SESSIONS)
