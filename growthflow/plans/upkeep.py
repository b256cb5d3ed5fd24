"""Data quality checks and table maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from growthflow.jobs.archive import ARCHIVE, archive_events
from growthflow.jobs.compaction import compact_events, summarize_month_partitions
from growthflow.jobs.repair import repair_windows
from growthflow.jobs.statuses import build_statuses, ingested_since, refresh_statuses
from growthflow.operators import event_audit, timeline
from growthflow.schemas import EVENTS, HISTORY, WINDOWS
from growthflow.sinks.warehouse import Warehouse
from growthflow.sources.folder import read_table


def timeline_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each month has backfilled history, live events or no data."""
    return timeline.monthly_coverage(read_table(spark, data_dir, EVENTS))


def history_parity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly metrics from the backfilled table with those from the history file alone."""
    return timeline.history_parity(
        read_table(spark, data_dir, EVENTS), read_table(spark, data_dir, HISTORY)
    )


def activity_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report filter outcomes for stored events: excluded as bot, excluded by type, or counted."""
    return event_audit.filter_outcomes(read_table(spark, data_dir, EVENTS))


def bot_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts excluded by the bot filter and their activity volume."""
    return event_audit.marked_bots(read_table(spark, data_dir, EVENTS))


def ingest_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ingestion lag and late event counts."""
    return event_audit.ingest_lags(read_table(spark, data_dir, EVENTS))


def ingest_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ingestion outages and count delayed events, including those delayed past month end."""
    return event_audit.detect_outages(read_table(spark, data_dir, EVENTS))


def compact_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the event table by month and login, and summarize each monthly partition."""
    return summarize_month_partitions(
        compact_events(Warehouse.temporary(spark, data_dir, EVENTS))
    )


def archive_old_events(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01"
) -> DataFrame:
    """Archive old events not needed for growth metrics, and return the union of both tables."""
    warehouse = Warehouse.temporary(spark, data_dir, EVENTS)
    archive_events(warehouse, cutoff)
    remaining_events, archived_events = (
        warehouse.table(spec).read().withColumn("archived", lit(spec is ARCHIVE))
        for spec in (EVENTS, ARCHIVE)
    )
    return remaining_events.union(archived_events)


def repair_stored_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a copy of the window table with the events; return it with each row's action."""
    return repair_windows(Warehouse.temporary(spark, data_dir, EVENTS, WINDOWS))


def incremental_growth_refresh(
    spark: SparkSession, data_dir: str, since: str = "2025-08-01"
) -> DataFrame:
    """Build statuses from events ingested before ``since``, apply the rest, and return changes."""
    warehouse = Warehouse.temporary(spark, data_dir)
    events = read_table(spark, data_dir, EVENTS)
    build_statuses(events.filter(~ingested_since(since)), warehouse)
    return refresh_statuses(events.filter(ingested_since(since)), warehouse)
