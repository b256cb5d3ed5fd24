"""A monthly growth summary that follows the event table batch by batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from growthflow.functions.periods import MONTH
from growthflow.operators.growth import (
    STATUS_COUNTS,
    aggregate_activity,
    status_counts,
    summary_columns,
)
from growthflow.operators.keys import Probe
from growthflow.operators.series import trim_calendar
from growthflow.schemas import EVENTS, TableSpec
from growthflow.sinks.parquet_table import ParquetTable
from growthflow.sinks.warehouse import Warehouse
from growthflow.streaming.runtime import StreamContext

_COUNT_COLUMNS = (*STATUS_COUNTS, "active_users")

USER_MONTHS = TableSpec(
    "user_months",
    {"user_id": "string", "activity_month": "date"},
    key=("user_id", "activity_month"),
)

# The counts include churn for the month after the latest one, ready for when that month begins.
# ``as_of`` is the last ``user_months`` commit applied. Each write is a snapshot of all months.
GROWTH_COUNTS = TableSpec(
    "growth_counts",
    {
        "activity_month": "date",
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
        "as_of": "int",
    },
    key=("activity_month",),
    revisable=True,
)


def start_summary(context: StreamContext) -> StreamingQuery:
    """Update the summary as ingestion and backfills add rows to the event table."""
    warehouse = context.warehouse
    events = warehouse.parquet_table(EVENTS)
    user_months = warehouse.parquet_table(USER_MONTHS)
    counts = warehouse.parquet_table(GROWTH_COUNTS)

    def update_summary(batch: DataFrame) -> int:
        batch_months = aggregate_activity(batch).select("user_id", MONTH.label())
        user_months.insert_absent(batch_months.orderBy(*USER_MONTHS.key))
        return _apply_pending_months(counts, user_months)

    if counts.is_blank():
        update_summary(events.starting_rows())
    return context.start(GROWTH_COUNTS.name, events.stream(), update_summary)


def read_summary(warehouse: Warehouse) -> DataFrame:
    """The monthly growth summary as :func:`start_summary` has left it."""
    counts = _stored_counts(warehouse.parquet_table(GROWTH_COUNTS))
    return trim_calendar(counts, "active_users").select(
        MONTH.label(), *summary_columns()
    )


def _apply_pending_months(counts: ParquetTable, user_months: ParquetTable) -> int:
    """Apply pending user months to the counts and return the number of months written.

    Pending rows are derived from the two tables alone, so a crash between writes loses no data.
    """
    applied_commit = counts.latest("as_of") or 0
    latest_commit = user_months.last_commit()
    if applied_commit == latest_commit:
        return 0
    all_months = _with_period(user_months.read())
    if applied_commit:
        pending_months = _with_period(user_months.written_after(applied_commit))
        updated = _compute_updated_counts(
            _stored_counts(counts), all_months, pending_months
        )
    else:
        updated = status_counts(all_months)
    return counts.upsert(
        updated.select(
            MONTH.label(), *_COUNT_COLUMNS, lit(latest_commit).alias("as_of")
        )
    )


def _compute_updated_counts(
    counts: DataFrame, all_months: DataFrame, pending_months: DataFrame
) -> DataFrame:
    """Return the counts after applying ``pending_months``, the newest rows of ``all_months``.

    Only affected users are reclassified: their counts without the pending rows are subtracted,
    and their counts with those rows are added.
    """
    affected = (
        Probe.of(pending_months, ["user_id"])
        .hits(all_months)
        .join(pending_months, ["user_id", "period"], "left")
    )
    is_pending = col("commit").isNotNull()
    signs = when(is_pending, lit([1])).otherwise(lit([-1, 1]))
    signed_counts = status_counts(
        affected.withColumn("sign", explode(signs)), by=["sign"]
    )
    totals = [F.sum(col("sign") * col(name)).alias(name) for name in _COUNT_COLUMNS]
    return (
        signed_counts.unionByName(counts.withColumn("sign", lit(1)))
        .groupBy("period")
        .agg(*totals)
    )


def _stored_counts(counts: ParquetTable) -> DataFrame:
    return _with_period(counts.newest_write()).select("period", *_COUNT_COLUMNS)


def _with_period(df: DataFrame) -> DataFrame:
    return df.withColumn("period", MONTH.of("activity_month")).drop("activity_month")
