"""Archive old events that are not needed for the monthly growth metrics."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, count, lit, struct

from growthflow.functions.events import is_contribution
from growthflow.functions.times import timestamp_ntz_literal
from growthflow.jobs.compaction import CompactionError, month_partition, write_by_month
from growthflow.operators.growth import aggregate_activity
from growthflow.reporting import Reporter, log_report
from growthflow.schemas import EVENTS
from growthflow.scratch import materialize_with_metrics
from growthflow.sinks.warehouse import Warehouse

ARCHIVE = replace(EVENTS, name="archived_events", stamp=None)


def archive_events(
    warehouse: Warehouse, cutoff: str, report: Reporter = log_report
) -> None:
    """Before a UTC time, keep only each login's first contribution per repository and month.

    The others are added to the archive first and only then leave the event table, by a compaction
    of their months. A run that is interrupted in between is completed by the next one. The
    compaction is put to use only if it shows the same users active in the same months, which is
    all that the growth summary depends on.
    """
    events = warehouse.parquet_table(EVENTS)
    old_events = events.read().filter(
        col("event_created_at") < timestamp_ntz_literal(cutoff)
    )
    first_event_id = F.min(struct("event_created_at", "event_id"))["event_id"].alias(
        "event_id"
    )
    grouped = old_events.filter(is_contribution()).groupBy(
        "actor_login", "repo_name", month_partition()
    )
    to_archive, metrics = materialize_with_metrics(
        old_events.join(grouped.agg(first_event_id), "event_id", "left_anti"),
        events=count("*"),
        months=collect_set(month_partition()),
    )

    def rewrite(df: DataFrame, path: str) -> None:
        remaining_events = write_by_month(
            df.join(to_archive, "event_id", "left_anti"), path
        )
        if not _find_missing_user_months(df, remaining_events).isEmpty():
            raise CompactionError("Archiving would change the monthly growth summary.")

    if metrics["events"]:
        warehouse.table(ARCHIVE).insert_absent(to_archive)
        events.compact(rewrite, month_partition(), again=metrics["months"])
    report(ARCHIVE.name, {"moved": metrics["events"], "kept": events.count()})


def _find_missing_user_months(events: DataFrame, kept: DataFrame) -> DataFrame:
    """Return the active user-months in ``events`` but not in ``kept``, using a single shuffle."""
    before = events.withColumn("is_kept", lit(False))
    after = kept.select(*events.columns).withColumn("is_kept", lit(True))
    return aggregate_activity(before.union(after), is_kept=bool_or("is_kept")).filter(
        ~col("is_kept")
    )
