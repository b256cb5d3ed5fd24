"""Merge stored events, live messages and backfilled history into a single timeline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    dayofmonth,
    lit,
    struct,
    when,
)

from growthflow.functions.events import is_placeholder
from growthflow.functions.periods import MONTH
from growthflow.functions.sketches import bitmask_agg
from growthflow.operators.growth import (
    aggregate_activity,
    status_periods,
    with_adjacent_periods,
)
from growthflow.operators.history import placeholder_events
from growthflow.operators.keys import Probe, first_per_key
from growthflow.operators.messages import valid_messages
from growthflow.operators.series import fill_gaps, count_by_period, trim_calendar
from growthflow.schemas import EVENT_FIELDS


def merge_event_sources(
    events: DataFrame, messages: DataFrame, history: DataFrame
) -> DataFrame:
    """Merge the sources into one row per event ID, tagged with its ``origin``.

    Stored events take precedence, followed by the first valid message, then history.
    """
    message_events = valid_messages(messages).select(
        *EVENT_FIELDS, lit("message").alias("origin"), "msg_offset"
    )
    backfilled = placeholder_events(history).withColumn("origin", lit("history"))
    candidates = message_events.unionByName(backfilled, allowMissingColumns=True)
    precedence = struct(col("origin") == "history", "msg_offset")
    incoming = first_per_key(candidates, ["event_id"], precedence).drop("msg_offset")
    stored = events.select(*EVENT_FIELDS, lit("stored").alias("origin"))
    return stored.unionByName(
        Probe.materializing(incoming, ["event_id"]).misses(events)
    )


def monthly_coverage(events: DataFrame) -> DataFrame:
    """Count backfilled events, live events, days with live data and repository names per month."""
    live_day = when(~is_placeholder(), dayofmonth("event_created_at"))
    repo_counts = events.groupBy(
        MONTH.of("event_created_at").alias("period"), "repo_name"
    ).agg(
        count_if(is_placeholder()).alias("backfilled"),
        count_if(~is_placeholder()).alias("live"),
        bitmask_agg(live_day).alias("days"),
    )
    count_exprs = {
        "backfilled_events": F.sum("backfilled"),
        "live_events": F.sum("live"),
        "live_days": bit_count(bit_or("days")).cast("bigint"),
        "repo_names": count("*"),
    }
    monthly_counts = repo_counts.groupBy("period").agg(
        *[c.alias(name) for name, c in count_exprs.items()]
    )
    return fill_gaps(monthly_counts).select(MONTH.label(), *count_exprs)


def history_parity(events: DataFrame, history: DataFrame) -> DataFrame:
    """Reconcile monthly counts from the history alone against the backfilled event table."""
    placeholders = Probe.materializing(placeholder_events(history), ["event_id"])
    sources = {
        "history": placeholders.rows,
        "table": events.select(*EVENT_FIELDS).union(placeholders.misses(events)),
    }
    history_events, table_events = (
        df.withColumn("side", lit(source)) for source, df in sources.items()
    )
    activity = aggregate_activity(history_events.unionByName(table_events), by=["side"])

    metrics = ("active", "new", "churned")
    periods = status_periods()
    period_exprs = {
        f"{source}_{metric}": when(col("side") == source, periods[f"{metric}_users"])
        for metric in metrics
        for source in sources
    }
    expected, actual = (
        array(*[f"{source}_{metric}" for metric in metrics]) for source in sources
    )
    counts = count_by_period(
        with_adjacent_periods(activity, by=["side"]), **period_exprs
    )
    return fill_gaps(trim_calendar(counts, "history_active")).select(
        MONTH.label(), *period_exprs, (expected == actual).alias("matches")
    )
