"""Batch aggregations of activity over short event-time windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from growthflow.functions.events import is_placeholder
from growthflow.functions.sketches import approx_distinct_logins
from growthflow.functions.times import (
    DAY_SECONDS,
    MINUTE_SECONDS,
    floor_time,
    time_bucket_index,
    time_bucket_start,
)
from growthflow.schemas import WINDOW_COUNTS, WINDOW_KEY
from growthflow.scratch import materialize_with_metrics
from growthflow.timing import WINDOW_SECONDS


def _slot() -> Column:
    return time_bucket_index(col("event_created_at"), WINDOW_SECONDS).alias("slot")


def _slot_bounds() -> list[Column]:
    return [
        time_bucket_start(col("slot"), WINDOW_SECONDS).alias("window_start"),
        time_bucket_start(col("slot") + 1, WINDOW_SECONDS).alias("window_end"),
    ]


def _slot_counts(events: DataFrame) -> DataFrame:
    return (
        events.filter(~is_placeholder())
        .groupBy(_slot())
        .agg(
            count("*").alias("total_events"),
            count_distinct("actor_login").alias("unique_active_users"),
        )
    )


def exact_windows(events: DataFrame) -> DataFrame:
    """Count events and distinct logins per non-empty window, excluding placeholder events."""
    return _slot_counts(events).select(*_slot_bounds(), *WINDOW_COUNTS)


def compare_window_counts(events: DataFrame, windows: DataFrame) -> DataFrame:
    """Compare event table row counts with the streaming job's message counts per window."""
    event_counts = events.groupBy(_slot()).count().select(*_slot_bounds(), "count")
    return event_counts.join(windows, list(WINDOW_KEY), "full").select(
        *WINDOW_KEY, zeroifnull("count").alias("stored_events"), "total_events"
    )


def reconcile_windows(stored_windows: DataFrame, events: DataFrame) -> DataFrame:
    """Merge recomputed counts into the stored windows, labeling each row with its ``action``.

    Windows after the latest stored one are excluded, as the streaming job has yet to write them.
    """
    latest_start = stored_windows.agg(F.max("window_start")).scalar()
    recomputed = exact_windows(events).filter(col("window_start") <= latest_start)
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "confirmed")
        .otherwise("updated")
    )
    counts = struct(*WINDOW_COUNTS)
    return (
        stored_windows.select(*WINDOW_KEY, counts.alias("old"))
        .join(
            recomputed.select(*WINDOW_KEY, counts.alias("new")),
            list(WINDOW_KEY),
            "full",
        )
        .select(
            *WINDOW_KEY,
            *[coalesce(new, old)[name].alias(name) for name in WINDOW_COUNTS],
            old["total_events"].alias("previous_total"),
            action.alias("action"),
        )
    )


def detect_spikes(
    events: DataFrame, min_events: int = 5, z_threshold: int = 3
) -> DataFrame:
    """Return windows whose volume z-score against the preceding 24 hours exceeds ``z_threshold``.

    Windows are partitioned by day, and each partition includes a copy of the previous day's rows.
    The comparison uses integer arithmetic, so a volume exactly at the threshold is never a spike.
    """
    slots_per_day = DAY_SECONDS // WINDOW_SECONDS
    counts, metrics = materialize_with_metrics(
        _slot_counts(events), first=F.min("slot")
    )
    slot = col("slot")
    volume = col("total_events").cast("decimal(14,0)")
    slot_day = floor(slot / slots_per_day)

    def sum_over_baseline(value: Column) -> Column:
        """Subtract two running totals, since a sliding frame would be recomputed for each row."""
        day_window = Window.partitionBy("day").orderBy(slot)
        sum_before_slot, sum_before_baseline = (
            zeroifnull(
                F.sum(value).over(
                    day_window.rangeBetween(Window.unboundedPreceding, -offset)
                )
            )
            for offset in (1, slots_per_day + 1)
        )
        return sum_before_slot - sum_before_baseline

    total = sum_over_baseline(col("total_events")).cast("decimal(16,0)")
    sum_of_squares = sum_over_baseline(volume * volume)
    # With n windows in the baseline, the deviation from the mean is scaled by n and the variance
    # by n squared.
    scaled_dev = slots_per_day * volume - col("total")
    scaled_var = col("spread")
    return (
        counts.withColumn("day", explode(array(slot_day, slot_day + 1)))
        .withColumns({"total": total, "squares": sum_of_squares})
        .withColumn(
            "spread", slots_per_day * col("squares") - col("total") * col("total")
        )
        .filter(
            (col("day") == slot_day) & (slot >= lit(metrics["first"]) + slots_per_day)
        )
        .filter(
            (volume >= min_events)
            & (scaled_dev > 0)
            & (scaled_dev * scaled_dev > z_threshold**2 * scaled_var)
        )
        .select(
            time_bucket_start(slot, WINDOW_SECONDS).alias("window_start"),
            *WINDOW_COUNTS,
            (col("total").cast("double") / slots_per_day).alias("baseline_mean"),
            (sqrt(scaled_var) / slots_per_day).alias("baseline_sd"),
        )
    )


def estimate_errors(
    messages: DataFrame, lengths_minutes: Sequence[int] = (10, 1440)
) -> DataFrame:
    """Compare approximate and exact distinct login counts per window, for each window length."""
    event_time = col("event_created_at")
    windows = [
        struct(
            lit(minutes).alias("window_minutes"),
            floor_time(event_time, minutes * MINUTE_SECONDS).alias("window_start"),
        )
        for minutes in lengths_minutes
    ]
    exact = col("exact_users")
    return (
        messages.select(inline(array(*windows)), "actor_login")
        .distinct()
        .groupBy("window_minutes", "window_start")
        .agg(
            count("actor_login").alias("exact_users"),
            approx_distinct_logins().alias("estimated_users"),
        )
        .withColumn("relative_error", try_divide(col("estimated_users") - exact, exact))
    )
