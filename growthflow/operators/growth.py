"""Growth accounting: classify users as new, retained, resurrected or churned in each period.

All metrics derive from *activity*, which has one row per user and period with a contribution.
It is partially aggregated before the first shuffle, so even a skewed login with a third of all
events is reduced to at most one row per period. Statuses are computed from each active row and
its previous and next rows, which avoids a cross join of users and periods.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lag,
    lead,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from growthflow.functions.events import is_contribution
from growthflow.functions.periods import MONTH, Grain
from growthflow.operators.series import (
    fill_gaps,
    period_window,
    count_by_period,
    trim_calendar,
)

ACTIVE_STATUSES = ("new", "retained", "resurrected")
STATUSES = (*ACTIVE_STATUSES, "churned")
STATUS_COUNTS = tuple(f"{status}_users" for status in STATUSES)


def aggregate_activity(
    events: DataFrame, grain: Grain = MONTH, by: Sequence[str] = (), **metrics: Column
) -> DataFrame:
    """Return one row per group, ``user_id`` and active ``period``, with the named aggregates."""
    contributions = events.filter(is_contribution())
    group_cols = (
        *by,
        col("actor_login").alias("user_id"),
        grain.of("event_created_at").alias("period"),
    )
    if not metrics:
        return contributions.select(*group_cols).distinct()
    return contributions.groupBy(*group_cols).agg(
        *[m.alias(name) for name, m in metrics.items()]
    )


def last_period(activity: DataFrame) -> Column:
    """Return the latest period with any activity, as a scalar subquery.

    Selecting the entire latest row keeps the subquery's shuffle identical to the outer query's,
    so Spark reuses the exchange. A plain ``max`` would scan the events a second time.
    """
    return activity.agg(max_by(struct(*activity.columns), "period")["period"]).scalar()


def with_adjacent_periods(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each user's ``previous`` and ``next`` active periods and current ``status``.

    Also adds ``leaves``, which is true if the user is inactive in the following period.
    """
    user_window = period_window(*by, "user_id")
    period = col("period")
    previous = col("previous")
    adjacent_periods = {
        "previous": lag(period).over(user_window),
        "next": lead(period).over(user_window),
    }
    return activity.withColumns(adjacent_periods).withColumns(
        {
            "status": active_status(previous.isNotNull(), previous == period - 1),
            "leaves": ~col("next").eqNullSafe(period + 1),
        }
    )


def active_status(
    has_prior_activity: Column, active_in_previous_period: Column
) -> Column:
    """Classify an active user as retained, resurrected or new."""
    return (
        when(active_in_previous_period, "retained")
        .when(has_prior_activity, "resurrected")
        .otherwise("new")
    )


def status_rows(activity: DataFrame, max_period: Column) -> DataFrame:
    """Return one row per user and period that has a status, up to ``max_period``.

    ``previous`` is the user's latest active period before that row's period.
    """
    period = col("period")
    active_row = struct(period, "status", "previous")
    churned_row = struct(
        (period + 1).alias("period"),
        lit("churned").alias("status"),
        period.alias("previous"),
    )
    return (
        with_adjacent_periods(activity)
        .select("user_id", inline(array(active_row, when(col("leaves"), churned_row))))
        .filter(period <= max_period)
    )


def status_periods() -> dict[str, Column]:
    """Map each status count to the period an active row counts in, for :func:`count_by_period`."""
    period = col("period")
    return {
        **{f"{s}_users": when(col("status") == s, period) for s in ACTIVE_STATUSES},
        "churned_users": when(col("leaves"), period + 1),
        "active_users": period,
    }


def status_counts(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count users by status per group and period, including churn after the last period."""
    return count_by_period(with_adjacent_periods(activity, by), by, **status_periods())


def status_calendar(activity: DataFrame, **extra_counts: Column) -> DataFrame:
    """Return the status counts and any extra counts for every period from first to last."""
    counts = count_by_period(
        with_adjacent_periods(activity), **status_periods(), **extra_counts
    )
    return fill_gaps(trim_calendar(counts, "active_users"))


def summary_columns() -> list[Column]:
    """Return the status count columns and the Quick Ratio (gained / churned, null if no churn)."""
    gained = col("new_users") + col("resurrected_users")
    quick_ratio = try_divide(gained, col("churned_users")).alias("quick_ratio")
    return [*map(col, STATUS_COUNTS), col("active_users"), quick_ratio]


def summarize_growth(
    activity: DataFrame, grain: Grain = MONTH, by: Sequence[str] = ()
) -> DataFrame:
    """The growth summary of each group and period in which someone has a status.

    All groups end with the last period in which anyone in any group was active.
    """
    counts = status_counts(activity, by)
    if by:
        observed = counts.filter(col("period") <= last_period(activity))
    else:
        observed = trim_calendar(counts, "active_users")
    return observed.select(*by, grain.label(), *summary_columns())


def growth_summary(
    events: DataFrame, grain: Grain = MONTH, by: Sequence[str] = ()
) -> DataFrame:
    """The growth summary of an event table, optionally for each value of some of its columns."""
    return summarize_growth(aggregate_activity(events, grain, by), grain, by)


def growth_statuses(events: DataFrame) -> DataFrame:
    """Return each user-month that has a status, with the user's previous active month."""
    activity = aggregate_activity(events)
    return status_rows(activity, last_period(activity)).select(
        "user_id",
        MONTH.label(),
        "status",
        MONTH.label("previous", "previous_active_month"),
    )
