"""Growth metric breakdowns: contributor flows between repositories and activity rule comparisons."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, explode, when

from growthflow.functions.events import (
    CODE_TYPES,
    is_bot,
    is_contribution,
    is_contribution_type,
    is_placeholder,
)
from growthflow.functions.periods import MONTH
from growthflow.operators.growth import (
    aggregate_activity,
    status_counts,
    summary_columns,
    with_adjacent_periods,
)
from growthflow.operators.joins import join_lookup
from growthflow.operators.series import count_by_period, trim_calendar
from growthflow.scratch import materialize_with_metrics


def repo_flows(events: DataFrame) -> DataFrame:
    """Count each repository's monthly contributor inflows by source and outflows by destination.

    An incoming user is new across all repositories, was active in other repositories the previous
    month, or is resurrected. An outgoing user is either active in other repositories or inactive.
    """
    month = col("period")
    overall_status = col("overall")
    activity, metrics = materialize_with_metrics(
        aggregate_activity(events, by=["repo_name"]), last=F.max(month)
    )
    overall_activity = with_adjacent_periods(
        activity.select("user_id", month).distinct()
    ).select(
        "user_id", month, col("status").alias("overall"), col("leaves").alias("quits")
    )
    joins_repo = col("status") != "retained"
    leaves_repo = col("leaves")
    goes_inactive = col("quits")
    flow_periods = {
        "newcomers": when(overall_status == "new", month),
        "from_other_repos": when(joins_repo & (overall_status == "retained"), month),
        "back_from_break": when(overall_status == "resurrected", month),
        "to_other_repos": when(leaves_repo & ~goes_inactive, month + 1),
        "gone_inactive": when(goes_inactive, month + 1),
    }
    joined = join_lookup(
        activity, overall_activity, ["user_id", "period"], spread_by=["repo_name"]
    )
    return (
        count_by_period(
            with_adjacent_periods(joined, by=["repo_name"]),
            ["repo_name"],
            **flow_periods
        )
        .filter(month <= metrics["last"])
        .select("repo_name", MONTH.label(), *flow_periods)
    )


def activity_rules() -> dict[str, Column]:
    """Return the standard activity predicate and four variants that each change one condition."""
    return {
        "standard": is_contribution(),
        "with_bots": is_contribution_type(),
        "any_event_type": ~is_bot(),
        "code_only": is_contribution() & col("event_type").isin(*CODE_TYPES),
        "without_history": is_contribution() & ~is_placeholder(),
    }


def growth_by_rule(events: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """The monthly growth summary under each named ``rule`` for what counts, in one pass.

    Each rule's summary ends with the last month in which someone was active under that rule.
    """
    matched_rules = array(
        *[when(bool_or(predicate), name) for name, predicate in rules.items()]
    )
    user = col("actor_login")
    month = MONTH.of("event_created_at")
    activity = (
        events.groupBy(user.alias("user_id"), month.alias("period"))
        .agg(matched_rules.alias("rule"))
        .withColumn("rule", explode("rule"))
        .filter(col("rule").isNotNull())
    )
    counts = trim_calendar(
        status_counts(activity, by=["rule"]), "active_users", by=["rule"]
    )
    return counts.select("rule", MONTH.label(), *summary_columns())
