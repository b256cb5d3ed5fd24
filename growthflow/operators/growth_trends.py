"""Growth trends: rolling windows, month to date, restatements, ledger and year over year."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    concat,
    dayofmonth,
    greatest,
    lag,
    lead,
    least,
    lit,
    nullifzero,
    try_divide,
    when,
)

from growthflow.functions.periods import DAY, MONTH
from growthflow.operators.growth import (
    ACTIVE_STATUSES,
    aggregate_activity,
    status_calendar,
    summary_columns,
    with_adjacent_periods,
)
from growthflow.operators.series import (
    lag_count,
    fill_gaps,
    period_window,
    running_total,
    count_by_period,
    trim_calendar,
)

MONTHS_PER_YEAR = 12


def rolling_summary(events: DataFrame, window_days: int = 28) -> DataFrame:
    """For every day, the growth summary of the trailing days against as many days before them.

    Users are not copied into every span that holds them. An active day counts its user in, and
    out again once it is too old or the next active day takes over; running totals then give the
    active users of one span and of two, from which all statuses follow.
    """
    day = col("period")
    deltas = count_by_period(
        with_adjacent_periods(aggregate_activity(events, DAY)),
        entered=day,
        left_one_span=least("next", day + window_days),
        left_two_spans=least("next", day + 2 * window_days),
        firsts=when(col("status") == "new", day),
    )
    rolling_counts = trim_calendar(fill_gaps(deltas), "entered").withColumns(
        {
            "active_users": running_total(col("entered") - col("left_one_span")),
            "in_either": running_total(col("entered") - col("left_two_spans")),
            "new_users": F.sum("firsts").over(
                period_window().rowsBetween(1 - window_days, 0)
            ),
        }
    )
    active = col("active_users")
    active_in_either = col("in_either")
    previous_active = lag_count(active, window_days)
    return rolling_counts.withColumns(
        {
            "retained_users": active + previous_active - active_in_either,
            "resurrected_users": active_in_either - previous_active - col("new_users"),
            "churned_users": active_in_either - active,
        }
    ).select(DAY.label(name="as_of_day"), *summary_columns())


def month_to_date(events: DataFrame, day: int = 10) -> DataFrame:
    """Compute each month's counts as of the end of ``day``, counting earlier months in full."""
    month = col("period")
    active_by_cutoff = col("early")
    activity = aggregate_activity(
        events, early=F.min(dayofmonth("event_created_at")) <= day
    )
    status_exprs = {
        f"{status}_users": when(active_by_cutoff & (col("status") == status), month)
        for status in ACTIVE_STATUSES
    }
    counts = count_by_period(
        with_adjacent_periods(activity),
        whole_month=month,
        active_users=when(active_by_cutoff, month),
        **status_exprs,
    )
    not_yet_returned = lag_count("whole_month") - col("retained_users")
    return fill_gaps(counts).select(
        MONTH.label(),
        "active_users",
        *status_exprs,
        not_yet_returned.alias("not_back_users"),
    )


def restatements(events: DataFrame) -> DataFrame:
    """Compare each month's counts as known at month end with their current values.

    Runs in a single pass instead of recomputing per month: each user-month records the month in
    which its first event was ingested and is treated as known from then on.
    """
    month = col("period")
    ingestion_month = col("known")
    user_window = period_window("user_id")
    activity = aggregate_activity(events, known=MONTH.of(F.min("ingested_at")))
    history = with_adjacent_periods(activity).withColumns(
        {
            "earlier_known": F.min(ingestion_month).over(
                user_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "next_known": lead(ingestion_month).over(user_window),
        }
    )
    is_new = col("status") == "new"
    churns_next_month = col("leaves")
    reported_new = is_new | (col("earlier_known") > month)
    reported_churned = churns_next_month | (col("next_known") > month + 1)
    period_exprs = {
        "active_then": when(ingestion_month <= month, month),
        "active_now": month,
        "new_then": when((ingestion_month <= month) & reported_new, month),
        "new_now": when(is_new, month),
        "churned_then": when(
            (ingestion_month <= month + 1) & reported_churned, month + 1
        ),
        "churned_now": when(churns_next_month, month + 1),
    }
    is_restated = _counts_as_of("then") != _counts_as_of("now")
    return fill_gaps(
        trim_calendar(count_by_period(history, **period_exprs), "active_now")
    ).select(MONTH.label(), *period_exprs, is_restated.alias("restated"))


def _counts_as_of(suffix: str) -> Column:
    return array(f"active_{suffix}", f"new_{suffix}", f"churned_{suffix}")


def contributor_ledger(events: DataFrame) -> DataFrame:
    """Build a monthly roll-forward of contributors. Evaluation fails if it does not balance."""
    opening = col("opening_users")
    churned = col("churned_users")
    inactive = running_total(churned - col("resurrected_users"))
    ledger = status_calendar(aggregate_activity(events)).select(
        MONTH.label(),
        lag_count("active_users").alias("opening_users"),
        (col("new_users") + col("resurrected_users")).alias("gained_users"),
        churned,
        col("active_users").alias("closing_users"),
        (inactive - churned).alias("dormant_users"),
        running_total("new_users").alias("total_users"),
    )
    return validate_balances(ledger).withColumn(
        "retention_rate", try_divide(opening - churned, opening)
    )


def validate_balances(ledger: DataFrame) -> DataFrame:
    """Return the ledger unchanged, failing on any row whose flows or totals do not reconcile.

    The assertion is applied as a filter so that column pruning cannot remove it.
    """
    closing = col("closing_users")
    churned = col("churned_users")
    flows_balance = closing == col("opening_users") + col("gained_users") - churned
    totals_balance = col("total_users") == closing + churned + col("dormant_users")
    error_message = concat(
        lit("The growth ledger does not balance in "), "activity_month"
    )
    return ledger.filter(
        assert_true(flows_balance & totals_balance, error_message).isNull()
    )


def year_over_year_change(events: DataFrame) -> DataFrame:
    """Break down each month's year-over-year change in net growth by status."""

    def yoy_delta(count_col: str) -> Column:
        return col(count_col) - lag(count_col, MONTHS_PER_YEAR).over(period_window())

    effects = status_calendar(aggregate_activity(events)).select(
        MONTH.label(),
        yoy_delta("new_users").alias("new_effect"),
        yoy_delta("resurrected_users").alias("resurrected_effect"),
        (-yoy_delta("churned_users")).alias("churn_effect"),
    )
    new, resurrected, churn = map(
        col, ("new_effect", "resurrected_effect", "churn_effect")
    )
    max_abs_effect = nullifzero(greatest(F.abs(new), F.abs(resurrected), F.abs(churn)))
    main_driver = (
        when(F.abs(new) == max_abs_effect, "new")
        .when(F.abs(resurrected) == max_abs_effect, "resurrected")
        .when(F.abs(churn) == max_abs_effect, "churned")
    )
    return effects.filter(new.isNotNull()).withColumns(
        {"net_effect": new + resurrected + churn, "main_driver": main_driver}
    )
