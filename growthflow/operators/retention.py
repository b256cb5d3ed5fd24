"""Contributor cohort retention, resurrection rates, survival curves and conversion."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    least,
    lit,
    product,
    try_divide,
    when,
    zeroifnull,
)

from growthflow.functions.events import (
    CONTRIBUTION_TYPES,
    PASSIVE_TYPES,
    is_bot,
    is_contribution_type,
    is_placeholder,
)
from growthflow.functions.periods import MONTH
from growthflow.functions.times import DAY_SECONDS, add_seconds, month_start
from growthflow.operators.growth import (
    aggregate_activity,
    last_period,
    with_adjacent_periods,
)
from growthflow.operators.series import (
    fill_gaps,
    period_window,
    running_total,
    count_by_period,
)


def cohorts(events: DataFrame) -> DataFrame:
    """Compute active users and retention by month for each monthly cohort of new users."""
    month, cohort = col("period"), col("cohort")
    cohort_counts = (
        aggregate_activity(events)
        .withColumn("cohort", F.min(month).over(Window.partitionBy("user_id")))
        .groupBy(cohort, month)
        .agg(count("*").alias("active_users"))
    )
    # There is at most one row per cohort and month, so an unpartitioned window is safe.
    cohort_matrix = fill_gaps(
        cohort_counts, by=["cohort"], until=F.max(month).over(Window.partitionBy())
    )
    cohort_size = first("active_users").over(period_window("cohort"))
    return cohort_matrix.select(
        MONTH.label("cohort", "cohort_month"),
        (month - cohort).alias("months_since"),
        cohort_size.alias("cohort_users"),
        "active_users",
        (col("active_users") / cohort_size).alias("retention"),
    )


def cohorts_by_entry_type(events: DataFrame) -> DataFrame:
    """Compute the size and retention of each monthly cohort by first contribution type.

    Timestamp ties go to the type that sorts first. Users first seen in the backfilled history are
    excluded because it has no event types. Retention is not yet known for the latest cohort, so
    its retention columns are null.
    """
    event_time = col("event_created_at")
    event_types = sorted(CONTRIBUTION_TYPES)
    first_times = {
        "backfilled": F.min(when(is_placeholder(), event_time)),
        **{
            name: F.min(when(col("event_type") == name, event_time))
            for name in event_types
        },
    }
    entry_type = coalesce(
        *[when(col(name) == least(*first_times), name) for name in first_times]
    )
    activity = aggregate_activity(events, **first_times)
    return (
        with_adjacent_periods(activity)
        .withColumns(
            {"entry_type": entry_type, "known": col("period") < last_period(activity)}
        )
        .filter((col("status") == "new") & col("entry_type").isin(*event_types))
        .groupBy(MONTH.label(name="cohort_month"), "entry_type")
        .agg(
            count("*").alias("newcomers"),
            when(F.max("known"), count_if(~col("leaves"))).alias("retained"),
            when(F.max("known"), count("next")).alias("ever_returned"),
        )
        .withColumn("retention", col("retained") / col("newcomers"))
    )


def comeback_rates(events: DataFrame) -> DataFrame:
    """Compute the resurrection hazard rate by number of months inactive."""
    activity = aggregate_activity(events)
    inactive_until = coalesce(col("next") - 1, last_period(activity))
    inactive_spells = (
        with_adjacent_periods(activity)
        .withColumn("length", inactive_until - col("period"))
        .filter(col("length") > 0)
    )
    return _life_table(inactive_spells, has_ended=col("next").isNotNull()).select(
        col("period").alias("months_away"),
        col("ended").alias("comebacks"),
        col("ongoing").alias("still_away"),
        "at_risk",
        col("hazard").alias("comeback_rate"),
    )


def first_spell_curve(events: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of users' first spells of consecutive active months."""
    activity = aggregate_activity(events)
    month = col("period")
    spells = (
        with_adjacent_periods(activity)
        .groupBy("user_id")
        .agg(
            F.min(month).alias("start"), F.min(when(col("leaves"), month)).alias("end")
        )
        .select(
            (col("end") - col("start") + 1).alias("length"),
            (col("end") < last_period(activity)).alias("has_ended"),
        )
    )
    survival = product(1 - zeroifnull("hazard")).over(period_window())
    return _life_table(spells, col("has_ended")).select(
        col("period").alias("spell_months"),
        "at_risk",
        col("ended").alias("churned_users"),
        survival.alias("survival"),
    )


def _life_table(spells: DataFrame, has_ended: Column) -> DataFrame:
    """Count ended, ongoing (censored) and at-risk spells per ``length`` from 1, with the hazard."""
    length = col("length")
    counts = count_by_period(
        spells,
        begun=lit(1),
        ended=when(has_ended, length),
        ongoing=when(~has_ended, length),
    )
    surviving_count = running_total(col("begun") - col("ended") - col("ongoing"))
    return (
        fill_gaps(counts)
        .withColumn("at_risk", surviving_count + col("ended"))
        .withColumn("hazard", try_divide("ended", "at_risk"))
    )


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Compute monthly conversion for users who watched or forked before any contribution."""
    event_time = col("event_created_at")
    is_passive = col("event_type").isin(*PASSIVE_TYPES)
    first_times = (
        events.filter((is_passive | is_contribution_type()) & ~is_bot())
        .groupBy("actor_login")
        .agg(
            F.min(when(is_passive, event_time)).alias("looked"),
            F.min(when(~is_passive, event_time)).alias("contributed"),
        )
    )
    first_passive_at = col("looked")
    first_contribution_at = col("contributed")
    within_30_days = first_contribution_at <= add_seconds(
        first_passive_at, 30 * DAY_SECONDS
    )
    return (
        first_times.filter(
            first_contribution_at.isNull() | (first_passive_at < first_contribution_at)
        )
        .groupBy(month_start(first_passive_at).alias("look_month"))
        .agg(
            count("*").alias("onlookers"),
            count(first_contribution_at).alias("converted"),
            count_if(within_30_days).alias("converted_30_days"),
        )
        .withColumn("conversion_rate", col("converted") / col("onlookers"))
    )
