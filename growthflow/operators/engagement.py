"""Engagement metrics that user counts do not capture: volume, intensity and concentration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    count_if,
    dayofmonth,
    greatest,
    lag,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from growthflow.functions.events import is_placeholder
from growthflow.functions.periods import MONTH
from growthflow.functions.sketches import bitmask_agg
from growthflow.operators.growth import aggregate_activity, with_adjacent_periods
from growthflow.operators.series import lag_count, fill_gaps, period_window


def volume_summary(events: DataFrame) -> DataFrame:
    """Compute monthly growth accounting on contribution volume instead of user counts.

    For a retained user, the smaller of the current and previous month's counts is retained
    volume; the difference between the two is expansion or contraction.
    """
    current = col("now")
    previous = col("before")
    status = col("status")
    activity = with_adjacent_periods(
        aggregate_activity(events, now=F.count("*"))
    ).withColumn(
        "before",
        when(status == "retained", lag(current).over(period_window("user_id"))),
    )
    metrics = {
        "contributions": current,
        "new": when(status == "new", current),
        "resurrected": when(status == "resurrected", current),
        "retained": when(status == "retained", least(current, previous)),
        "expansion": when(current > previous, current - previous),
        "contraction": when(current < previous, previous - current),
    }
    monthly_totals = activity.groupBy("period").agg(
        *[zeroifnull(F.sum(metric)).alias(name) for name, metric in metrics.items()]
    )
    gained = col("new") + col("resurrected") + col("expansion")
    lost = lag_count("contributions") - col("retained")
    return fill_gaps(monthly_totals).select(
        MONTH.label(),
        *metrics,
        (lost - col("contraction")).alias("churned"),
        try_divide(gained, lost).alias("quick_ratio"),
    )


def active_day_curve(events: DataFrame) -> DataFrame:
    """Count users, and those retained the next month, by month and number of active days.

    Only live events are included, since backfilled history has no day-level granularity.
    ``active_next_month`` is null for the latest month, whose following month has no data yet.
    """
    active_days = bit_count(bitmask_agg(dayofmonth("event_created_at")))
    activity = aggregate_activity(
        events.filter(~is_placeholder()), active_days=active_days
    )
    histogram = (
        with_adjacent_periods(activity)
        .groupBy("period", "active_days")
        .agg(
            F.count("*").alias("users"),
            count_if(~col("leaves")).alias("active_next_month"),
        )
    )
    share = col("users") / F.sum("users").over(Window.partitionBy("period"))
    has_next_month = col("period") < F.max("period").over(Window.partitionBy())
    retained = when(has_next_month, col("active_next_month")).alias("active_next_month")
    return histogram.select(
        MONTH.label(), "active_days", "users", share.alias("share"), retained
    )


def concentration(events: DataFrame) -> DataFrame:
    """Find the minimum number of users covering half of each repository's monthly contributions.

    Users are grouped by contribution count before sorting. A month with n contributions has fewer
    than sqrt(2n) distinct counts, so window partitions stay small even for the largest repository.
    """
    group_keys = ("repo_name", "period")
    per_user = col("each")
    user_count = col("users")
    histogram = (
        aggregate_activity(events, by=["repo_name"], each=F.count("*"))
        .groupBy(*group_keys, per_user)
        .agg(F.count("*").alias("users"))
    )
    window = Window.partitionBy(*group_keys)
    preceding_total = (
        F.sum(per_user * user_count).over(window.orderBy(per_user.desc()))
        - per_user * user_count
    )
    doubled_shortfall = F.sum(per_user * user_count).over(window) - 2 * preceding_total
    users_needed = _clamp(ceil(doubled_shortfall / (2 * per_user)), user_count)
    return (
        histogram.withColumn("needed", users_needed)
        .groupBy(*group_keys)
        .agg(
            F.sum(per_user * user_count).alias("contributions"),
            F.sum(user_count).alias("contributors"),
            F.sum("needed").alias("core_contributors"),
            (F.max(per_user) / F.sum(per_user * user_count)).alias("top_share"),
        )
        .withColumn("period", MONTH.label())
        .withColumnRenamed("period", MONTH.column)
    )


def _clamp(count: Column, upper_bound: Column) -> Column:
    return greatest(lit(0), least(count, upper_bound))
