"""Approximate queries that run in bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from growthflow.jobs.sketches import update_daily_sketches, update_monthly_sketches
from growthflow.operators import delivery_audit, estimates
from growthflow.schemas import EVENTS, MESSAGES
from growthflow.sinks.warehouse import Warehouse
from growthflow.sources.folder import read_table


def approx_active_user_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active contributors per day, week, month and year from stored daily sketches."""
    sketches = update_daily_sketches(Warehouse.temporary(spark, data_dir, EVENTS))
    return estimates.active_user_rollup(sketches)


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, 7-day and 28-day active contributors and stickiness for each day."""
    sketches = estimates.daily_sketches(read_table(spark, data_dir, EVENTS))
    return estimates.rolling_active_users(sketches)


def approx_growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly status counts from one stored sketch per month, without per-user rows."""
    sketches = update_monthly_sketches(Warehouse.temporary(spark, data_dir, EVENTS))
    return estimates.estimated_growth(sketches)


def approx_heavy_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with at least 1% of all events, including unlabeled bots."""
    return estimates.find_heavy_hitters(read_table(spark, data_dir, EVENTS))


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly latency percentiles from event creation to arrival in the message log."""
    return delivery_audit.delivery_lags(read_table(spark, data_dir, MESSAGES))
