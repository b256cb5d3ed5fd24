"""Incrementally maintain the growth status table without rescanning historical events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when

from growthflow.functions.periods import MONTH
from growthflow.functions.times import timestamp_ntz_literal
from growthflow.operators.growth import aggregate_activity, growth_statuses, status_rows
from growthflow.operators.keys import Probe
from growthflow.reporting import Reporter, log_report
from growthflow.schemas import TableSpec
from growthflow.scratch import materialize
from growthflow.sinks.warehouse import Warehouse

GROWTH_STATUSES = TableSpec(
    "growth_statuses",
    {"user_id": "string", "activity_month": "date", "status": "string"},
    key=("user_id", "activity_month"),
    revisable=True,
)


def ingested_since(timestamp: str) -> Column:
    """Match events ingested at or after a UTC timestamp such as ``"2025-08-01 12:00:00"``."""
    return col("ingested_at") >= timestamp_ntz_literal(timestamp)


def build_statuses(
    events_df: DataFrame, warehouse: Warehouse, report: Reporter = log_report
) -> None:
    """Compute all growth statuses and upsert them into the status table."""
    rows_written = warehouse.parquet_table(GROWTH_STATUSES).upsert(
        growth_statuses(events_df)
    )
    report(GROWTH_STATUSES.name, {"written": rows_written})


def refresh_statuses(
    new_events_df: DataFrame, warehouse: Warehouse, report: Reporter = log_report
) -> DataFrame:
    """Apply new events, including late arrivals, to the status table and return the changes.

    Each user's active months are derived from the stored statuses. Only two groups are
    reclassified: users with new events, and users in the latest stored month, whose churn
    cannot be detected until a later month begins.
    """
    table = warehouse.parquet_table(GROWTH_STATUSES)
    month = MONTH.of("activity_month").alias("period")
    new_activity_df = materialize(aggregate_activity(new_events_df))
    stored_keys_df = table.history().select("user_id", month)
    max_stored_period = stored_keys_df.agg(F.max("period")).scalar()
    max_new_period = new_activity_df.agg(F.max("period")).scalar()

    latest_keys_df = stored_keys_df.filter(col("period") == max_stored_period)
    affected_users_df = (
        new_activity_df.union(latest_keys_df).select("user_id").distinct()
    )
    stored_df = table.lookup(Probe.materializing(affected_users_df, ["user_id"]))
    before_df = materialize(stored_df.select("user_id", month, "status"))

    activity_df = (
        before_df.filter(col("status") != "churned")
        .drop("status")
        .union(new_activity_df)
        .distinct()
    )
    after_df = status_rows(activity_df, greatest(max_stored_period, max_new_period))
    changes_df = materialize(_diff_statuses(before_df, after_df))
    rows_written = table.upsert(changes_df.withColumnRenamed("new_status", "status"))
    report(GROWTH_STATUSES.name, {"written": rows_written})
    return changes_df


def _diff_statuses(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    old_status = col("old_status")
    new_status = col("new_status")
    return (
        after_df.withColumnRenamed("status", "new_status")
        .join(
            before_df.withColumnRenamed("status", "old_status"),
            ["user_id", "period"],
            "left",
        )
        .filter(~old_status.eqNullSafe(new_status))
        .select(
            "user_id",
            MONTH.label(),
            old_status,
            new_status,
            when(old_status.isNull(), "insert").otherwise("update").alias("action"),
        )
    )
