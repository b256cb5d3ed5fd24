"""Growth accounting over the event table.

Users are identified by exact login match and are active in any period with a contribution. In each
period a user is *new* (first active period), *retained* (also active the period before),
*resurrected* (otherwise active) or *churned* (inactive, but active the period before).
"""

from pyspark.sql import DataFrame, SparkSession

from growthflow.functions.periods import DAY, WEEK
from growthflow.jobs import views
from growthflow.operators import breakdowns, growth, growth_trends, renames, transitions
from growthflow.schemas import EVENTS, RENAMES
from growthflow.sources.folder import parquet_relation, read_table, table_path


def _load_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return views.define_view(
        spark, parquet_relation(table_path(data_dir, EVENTS)), name
    )


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of each human contributor's active months."""
    return _load_view(spark, data_dir, views.ACTIVITY_VIEW)


def growth_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of every contributor-month and its status, if any."""
    return _load_view(spark, data_dir, views.CLASSIFICATION_VIEW)


def monthly_growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the main report view: users per status and Quick Ratio by month."""
    return _load_view(spark, data_dir, views.SUMMARY_VIEW)


def growth_status_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only contributor-months with a status, a small subset of the full classification."""
    return growth.growth_statuses(read_table(spark, data_dir, EVENTS))


def daily_growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The growth summary by UTC day."""
    return growth.growth_summary(read_table(spark, data_dir, EVENTS), DAY)


def weekly_growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The growth summary by week from Monday, which reacts sooner than the monthly one."""
    return growth.growth_summary(read_table(spark, data_dir, EVENTS), WEEK)


def rolling_growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The growth summary of the trailing 28 days on every day, which has no partial periods."""
    return growth_trends.rolling_summary(read_table(spark, data_dir, EVENTS))


def month_to_date_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return growth through day 10 of each month, so an incomplete month is comparable."""
    return growth_trends.month_to_date(read_table(spark, data_dir, EVENTS))


def growth_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes to each month's metrics from late events and backfills after month end."""
    return growth_trends.restatements(read_table(spark, data_dir, EVENTS))


def growth_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile opening, gained, lost, closing and dormant contributor counts by month."""
    return growth_trends.contributor_ledger(read_table(spark, data_dir, EVENTS))


def growth_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each month's year-over-year change to new, resurrected and churned users."""
    return growth_trends.year_over_year_change(read_table(spark, data_dir, EVENTS))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month contributor status transitions, including the dormant state."""
    return transitions.transitions(read_table(spark, data_dir, EVENTS))


def project_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project users 12 months ahead from the last 12 months' inflow and transition rates."""
    return transitions.projection(read_table(spark, data_dir, EVENTS))


def projection_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the projection against actuals for the last six months."""
    return transitions.backtest(read_table(spark, data_dir, EVENTS))


def growth_rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly growth per rule: with bots, all event types, code only and no backfill."""
    events = read_table(spark, data_dir, EVENTS)
    return breakdowns.growth_by_rule(events, breakdowns.activity_rules())


def repo_growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly growth summary of each repository name as recorded."""
    return growth.growth_summary(read_table(spark, data_dir, EVENTS), by=["repo_name"])


def repo_contributor_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each repository's contributor gains and losses into external and cross-repo flows."""
    tables = [read_table(spark, data_dir, spec) for spec in (EVENTS, RENAMES)]
    return breakdowns.repo_flows(renames.with_current_repo_names(*tables))


def resolve_repo_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each repository name in the rename log to its current name."""
    return renames.resolve_current_names(read_table(spark, data_dir, RENAMES))


def renamed_repo_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly growth summary per repository, without the false churn that a rename causes."""
    return renames.growth_across_renames(
        read_table(spark, data_dir, EVENTS), read_table(spark, data_dir, RENAMES)
    )
