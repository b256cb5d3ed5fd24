"""Contributor-level reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, row_number, when

from growthflow.functions.periods import MONTH
from growthflow.operators.growth import (
    active_status,
    aggregate_activity,
    last_period,
    with_adjacent_periods,
)
from growthflow.operators.series import period_window


def lifecycles(events: DataFrame) -> DataFrame:
    """Return each contributor's tenure, volume, streaks and status in the latest month."""
    activity = aggregate_activity(events, contributions=count("*"))
    month, status = col("period"), col("status")
    streak_start = F.max(when(status != "retained", month)).over(
        period_window("user_id")
    )
    profiles = (
        with_adjacent_periods(activity)
        .withColumn("streak", month - streak_start + 1)
        .groupBy("user_id")
        .agg(
            F.min(month).alias("first"),
            F.max(month).alias("last"),
            F.max("previous").alias("last_but_one"),
            count("*").alias("active_months"),
            F.sum("contributions").alias("contributions"),
            F.max("streak").cast("bigint").alias("longest_streak"),
            count_if(status == "resurrected").alias("comebacks"),
        )
        .withColumn("months_idle", last_period(activity) - col("last"))
    )
    prev_active_month = col("last_but_one")
    current_status = (
        when(col("months_idle") > 1, "dormant")
        .when(col("months_idle") == 1, "churned")
        .otherwise(
            active_status(
                prev_active_month.isNotNull(), prev_active_month == col("last") - 1
            )
        )
    )
    return profiles.select(
        "user_id",
        MONTH.label("first", "first_month"),
        MONTH.label("last", "last_month"),
        "active_months",
        "contributions",
        "longest_streak",
        "comebacks",
        current_status.alias("current_status"),
    )


def top_churned(
    events: DataFrame, places: int = 10, lookback_months: int = 3
) -> DataFrame:
    """Return each month's top churned users, ranked by contributions in the preceding months.

    Spark applies the limit on ``place`` in every task before shuffling by month, so no single
    task has to process all of a month's churned users.
    """
    activity = aggregate_activity(events, contributions=count("*"))
    rolling_sum = F.sum("contributions").over(
        period_window("user_id").rangeBetween(1 - lookback_months, 0)
    )
    rank_window = Window.partitionBy("period").orderBy(
        desc("recent_contributions"), "user_id"
    )
    return (
        with_adjacent_periods(activity)
        .withColumn("recent_contributions", rolling_sum)
        .filter(col("leaves") & (col("period") < last_period(activity)))
        .withColumn("period", col("period") + 1)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select(
            MONTH.label(),
            "place",
            "user_id",
            "recent_contributions",
            MONTH.label("next", "returned_month"),
        )
    )
