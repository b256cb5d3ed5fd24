"""Contributor lifecycle, retention and engagement queries."""

from pyspark.sql import DataFrame, SparkSession

from growthflow.operators import contributors, engagement, retention
from growthflow.schemas import EVENTS
from growthflow.sources.folder import read_table


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention triangle: the share of each monthly cohort active in later months."""
    return retention.cohorts(read_table(spark, data_dir, EVENTS))


def newcomer_entry_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return second-month retention by type of first contribution."""
    return retention.cohorts_by_entry_type(read_table(spark, data_dir, EVENTS))


def resurrection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resurrection rate by number of inactive months."""
    return retention.comeback_rates(read_table(spark, data_dir, EVENTS))


def first_spell_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survival curve for time to first churn, accounting for right censoring."""
    return retention.first_spell_curve(read_table(spark, data_dir, EVENTS))


def onlooker_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion funnel from an initial watch or fork to a contribution."""
    return retention.conversion_funnel(read_table(spark, data_dir, EVENTS))


def contributor_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contributor's tenure, streaks, resurrections and current status."""
    return contributors.lifecycles(read_table(spark, data_dir, EVENTS))


def top_churned_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each month's top ten churned contributors by activity, and when they returned."""
    return contributors.top_churned(read_table(spark, data_dir, EVENTS))


def contribution_growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly growth weighted by contributions, so maintainer churn has more impact."""
    return engagement.volume_summary(read_table(spark, data_dir, EVENTS))


def active_days_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly distribution of contributors' active days, with next-month retention."""
    return engagement.active_day_curve(read_table(spark, data_dir, EVENTS))


def contributor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contributor concentration per repository and month, a measure of churn exposure."""
    return engagement.concentration(read_table(spark, data_dir, EVENTS))
