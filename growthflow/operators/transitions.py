"""Month-over-month growth state transitions and Markov chain projections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    inline,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from growthflow.functions.periods import MONTH
from growthflow.operators.growth import (
    ACTIVE_STATUSES,
    STATUSES,
    aggregate_activity,
    status_calendar,
)
from growthflow.operators.series import lag_count, running_total
from growthflow.scratch import materialize

STATES = (*STATUSES, "dormant")

# Each state has two possible transitions, depending on whether the user is active next month.
_NEXT_STATE_IF_ACTIVE = {
    s: "retained" if s in ACTIVE_STATUSES else "resurrected" for s in STATES
}
_NEXT_STATE_IF_INACTIVE = {
    s: "churned" if s in ACTIVE_STATUSES else "dormant" for s in STATES
}


def _monthly_flows(events: DataFrame) -> DataFrame:
    """Compute monthly user and transition counts for each state.

    For state S, ``S_users`` is the current count, ``from_S`` is the previous month's count, and
    ``active_S`` is the number of ``from_S`` users who are active in the current month.

    Dormant users are derived from a running total to avoid a row per user per inactive month.
    """
    month, status = col("period"), col("status")
    inactive_months = month - col("previous") - 1
    is_active_next_month = ~col("leaves")
    calendar = status_calendar(
        aggregate_activity(events),
        **{
            f"active_{s}": when((status == s) & is_active_next_month, month + 1)
            for s in ACTIVE_STATUSES
        },
        active_churned=when(inactive_months == 1, month),
        active_dormant=when(inactive_months > 1, month),
    )
    churned = col("churned_users")
    dormant = running_total(churned - col("resurrected_users")) - churned
    return calendar.withColumn("dormant_users", dormant).withColumns(
        {f"from_{state}": lag_count(f"{state}_users") for state in STATES}
    )


def transitions(events: DataFrame) -> DataFrame:
    """Return each transition's monthly user count and its share of the source state."""
    transition_structs = []
    for state in STATES:
        total = col(f"from_{state}")
        active = col(f"active_{state}")
        for target, users in (
            (_NEXT_STATE_IF_ACTIVE[state], active),
            (_NEXT_STATE_IF_INACTIVE[state], total - active),
        ):
            transition_structs.append(
                struct(
                    lit(state).alias("from_status"),
                    lit(target).alias("to_status"),
                    users.alias("users"),
                    try_divide(users, total).alias("share"),
                )
            )
    flows = _monthly_flows(events)
    return flows.select(MONTH.label(), inline(array(*transition_structs))).filter(
        col("users") > 0
    )


def projection(
    events: DataFrame, months_ahead: int = 12, base_months: int = 12
) -> DataFrame:
    """Project monthly users per state using a Markov chain with a constant inflow of new users.

    Transition probabilities and inflow are pooled over the last ``base_months``. States with no
    observed transitions get a zero probability of being active the next month.
    """
    return _project(_with_age(_monthly_flows(events)), 0, months_ahead, base_months)


def backtest(
    events: DataFrame, held_out_months: int = 6, base_months: int = 12
) -> DataFrame:
    """Compare projected and actual active users over the last ``held_out_months``.

    ``unchanged_users`` is a naive baseline: the active users in the last month before the holdout.
    """
    flows = materialize(_with_age(_monthly_flows(events)))
    age = col("age")
    actual_users = col("actual_users")
    projected = _project(flows, held_out_months, held_out_months, base_months).select(
        "months_ahead", MONTH.column, col("active_users").alias("projected_users")
    )
    baseline_users = (
        flows.filter(age == held_out_months).select("active_users").scalar()
    )
    actuals = flows.select(
        MONTH.label(),
        baseline_users.alias("unchanged_users"),
        col("active_users").alias("actual_users"),
    )
    relative_errors = {
        f"{forecast}_error": try_divide(
            col(f"{forecast}_users") - actual_users, actual_users
        )
        for forecast in ("projected", "unchanged")
    }
    return projected.join(actuals, MONTH.column).withColumns(relative_errors)


def _with_age(flows: DataFrame) -> DataFrame:
    return flows.withColumn(
        "age", F.max("period").over(Window.partitionBy()) - col("period")
    )


def _project(
    flows: DataFrame, from_age: int, months_ahead: int, base_months: int
) -> DataFrame:
    """Project user counts starting from ``from_age`` months before the latest month."""
    base_flows = flows.filter(col("age").between(from_age, from_age + base_months - 1))
    counts = struct(
        *[col(f"{s}_users").cast("double").alias(f"{s}_users") for s in STATES]
    )
    chain_params = base_flows.agg(
        F.max("period").alias("last"),
        max_by(counts, "period").alias("start"),
        (F.sum("new_users") / base_months).alias("inflow"),
        *[
            zeroifnull(try_divide(F.sum(f"active_{s}"), F.sum(f"from_{s}"))).alias(
                f"p_{s}"
            )
            for s in STATES
        ],
    )
    horizon = col("months_ahead")
    return (
        chain_params.filter(col("last").isNotNull())
        .withColumn("months_ahead", explode(sequence(lit(1), lit(months_ahead))))
        .withColumn("period", col("last") + horizon)
        .withColumn(
            "expected",
            aggregate(sequence(lit(1), horizon), "start", _project_next_month),
        )
        .select(horizon, MONTH.label(), "expected.*")
        .withColumn("active_users", sum(col(f"{s}_users") for s in ACTIVE_STATUSES))
    )


def _project_next_month(counts: Column, _step: Column) -> Column:
    inflows = {state: [] for state in STATES}
    inflows["new"].append(col("inflow"))
    for state in STATES:
        users = counts[f"{state}_users"]
        active_probability = col(f"p_{state}")
        inflows[_NEXT_STATE_IF_ACTIVE[state]].append(users * active_probability)
        inflows[_NEXT_STATE_IF_INACTIVE[state]].append(users * (1 - active_probability))
    return struct(
        *[sum(terms).alias(f"{state}_users") for state, terms in inflows.items()]
    )
