"""Event table audits: filtered-out events and data freshness."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    to_date,
    when,
)

from growthflow.functions.events import (
    is_bot,
    is_contribution,
    is_contribution_type,
    is_placeholder,
)
from growthflow.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    MICROS_PER_SECOND,
    MINUTE_SECONDS,
    add_seconds,
    micros_between,
    month_start,
    time_bucket_index,
)
from growthflow.operators.joins import join_lookup
from growthflow.operators.percentiles import exact_percentiles
from growthflow.timing import LATENESS_SECONDS


def filter_outcomes(events: DataFrame) -> DataFrame:
    """Count bot events, events excluded by type, and contributions per month and event type."""
    month = month_start("event_created_at").alias("activity_month")
    login_counts = events.groupBy(month, "event_type", "actor_login").count()

    def count_events_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return login_counts.groupBy("activity_month", "event_type").agg(
        F.sum("count").alias("events"),
        count_events_if(is_bot()).alias("bot_events"),
        count_events_if(~is_bot() & ~is_contribution_type()).alias("unlisted_events"),
        count_events_if(is_contribution()).alias("contributions"),
        count_if(is_contribution()).alias("contributors"),
    )


def marked_bots(events: DataFrame) -> DataFrame:
    """Return the logins marked as bots, with their event counts and share of all events."""
    total_events = events.agg(count("*")).scalar()
    return (
        events.filter(is_bot())
        .groupBy("actor_login")
        .agg(
            count("*").alias("events"),
            count_if(is_contribution_type()).alias("listed_events"),
            count_distinct("repo_name").alias("repo_names"),
            F.min("event_created_at").alias("first_event_at"),
            F.max("event_created_at").alias("last_event_at"),
        )
        .withColumn("event_share", col("events") / total_events)
    )


def ingest_lags(events: DataFrame) -> DataFrame:
    """Compute exact ingestion lag statistics for live events per ingestion day, in seconds."""
    lag = col("lag")
    lags = events.filter(~is_placeholder()).select(
        to_date("ingested_at").alias("ingest_day"),
        micros_between(col("event_created_at"), col("ingested_at")).alias("lag"),
    )
    percentiles = {"median_lag": 50, "p95_lag": 95, "max_lag": 100}
    late_conditions = {
        "over_ten_minutes": lag > 10 * MINUTE_SECONDS * MICROS_PER_SECOND,
        "over_one_day": lag > DAY_SECONDS * MICROS_PER_SECOND,
    }
    daily_stats = exact_percentiles(
        lags, "ingest_day", "lag", percentiles, events=lit(True), **late_conditions
    )
    lag_seconds = [(col(name) / MICROS_PER_SECOND).alias(name) for name in percentiles]
    return daily_stats.select("ingest_day", "events", *lag_seconds, *late_conditions)


def detect_outages(events: DataFrame, min_events: int = 3) -> DataFrame:
    """Detect ingestion gaps of over an hour during which events were still being created.

    An event counts as *held* if it was created during the gap and exceeded the allowed lateness
    before the gap ended. Events held past month end were missing from that month's first report.
    """
    live_events = events.filter(~is_placeholder())
    event_time, start, end = map(
        col, ("event_created_at", "outage_start", "outage_end")
    )
    is_held = (event_time > start) & (add_seconds(event_time, LATENESS_SECONDS) < end)
    events_with_hour = live_events.withColumn(
        "hour", time_bucket_index(event_time, HOUR_SECONDS)
    )
    return (
        join_lookup(
            events_with_hour,
            _ingest_gap_hours(live_events),
            ["hour"],
            spread_by=["event_id"],
        )
        .filter(is_held & (col("ingested_at") >= end))
        .groupBy(start, end)
        .agg(
            count("*").alias("held_events"),
            count_distinct("actor_login").alias("held_logins"),
            count_if(month_start(event_time) < month_start(end)).alias(
                "held_past_month_end"
            ),
        )
        .filter(col("held_events") >= min_events)
    )


def _ingest_gap_hours(live_events: DataFrame) -> DataFrame:
    """Return gaps of over an hour between writes, with one row per ``hour`` that a gap overlaps."""
    ingested_at, start, end = map(col, ("ingested_at", "outage_start", "outage_end"))
    hourly_writes = live_events.groupBy(
        time_bucket_index(ingested_at, HOUR_SECONDS).alias("hour")
    ).agg(
        F.min(ingested_at).alias("outage_end"), F.max(ingested_at).alias("last_write")
    )
    gap_hours = sequence(time_bucket_index(start, HOUR_SECONDS), "hour")
    return (
        hourly_writes.withColumn(
            "outage_start", F.lag("last_write").over(Window.orderBy("hour"))
        )
        .filter(end > add_seconds(start, HOUR_SECONDS))
        .select(start, end, explode(gap_hours).alias("hour"))
    )
