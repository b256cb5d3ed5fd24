"""Compact tables built from many small writes to keep reads efficient."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    xxhash64,
)

from growthflow.functions.times import month_start
from growthflow.operators.keys import Probe
from growthflow.reporting import Reporter, log_report
from growthflow.schemas import EVENTS, TableSpec
from growthflow.sinks.parquet_table import ParquetTable
from growthflow.sinks.warehouse import Warehouse

# Ending the sort key with event_id lets range partitioning split a skewed user-month across tasks.
_SORT_COLUMNS = ("activity_month", "actor_login", "event_created_at", "event_id")


class CompactionError(Exception):
    """The rewritten table failed validation and was not committed."""


def compact_events(warehouse: Warehouse, report: Reporter = log_report) -> DataFrame:
    """Compact the event table by month and login, and return the result with ``activity_month``.

    Only month partitions with new events are rewritten. Existing files are never modified, and the
    table switches to the new files only once they are complete and verified, so an interruption
    cannot lose data. Ingestion can run concurrently.
    """
    table = warehouse.parquet_table(EVENTS)

    def rewrite(events: DataFrame, path: str) -> None:
        _verify_new_ids(table)
        report("compaction", {"written": write_by_month(events, path).count()})

    table.compact(rewrite, month_partition())
    return table.starting_rows().withColumn(
        "activity_month", month_start("event_created_at")
    )


def month_partition() -> Column:
    """Return the partition directory name that :func:`write_by_month` uses for an event."""
    return concat(
        lit("activity_month="), month_start("event_created_at").cast("string")
    )


def write_by_month(events: DataFrame, path: str) -> DataFrame:
    """Write events partitioned by month and sorted by login, then verify and return the output."""
    with_month = events.withColumn("activity_month", month_start("event_created_at"))
    has_null = reduce(operator.or_, [col(name).isNull() for name in EVENTS.columns])
    observation = Observation()
    metrics = [count("*").alias("rows"), count_if(has_null).alias("bad")]
    # Observe after the sort, which reads its input twice because it samples for range boundaries.
    sorted_events = with_month.orderBy(*_SORT_COLUMNS).observe(observation, *metrics)
    sorted_events.write.partitionBy("activity_month").parquet(path)
    if invalid_count := observation.get["bad"]:
        raise CompactionError(f"{invalid_count} events have a null column.")
    compacted = events.sparkSession.read.schema(
        f"{EVENTS.ddl}, activity_month date"
    ).parquet(path)
    _verify_compacted_table(compacted, observation.get["rows"])
    return compacted


def compact_by_key(warehouse: Warehouse, spec: TableSpec) -> None:
    """Compact a keyed table other than the event table, sorting by key and dropping stale rows."""
    table = warehouse.parquet_table(spec)
    if table.last_commit():
        table.compact(lambda df, path: df.orderBy(*spec.key).write.parquet(path))


def summarize_month_partitions(compacted: DataFrame) -> DataFrame:
    """Return event statistics and the file count for each month partition of a compacted table."""
    file_hash = xxhash64("_metadata.file_name").alias("file")
    partial_aggs = compacted.groupBy("activity_month", file_hash, "actor_login").agg(
        count("*").alias("events"),
        F.min("event_created_at").alias("first"),
        F.max("event_created_at").alias("last"),
        F.max("ingested_at").alias("ingested"),
    )
    return partial_aggs.groupBy("activity_month").agg(
        F.sum("events").alias("events"),
        count_distinct("actor_login").alias("logins"),
        F.min("first").alias("first_event_at"),
        F.max("last").alias("last_event_at"),
        F.max("ingested").alias("last_ingested_at"),
        count_distinct("file").alias("files"),
    )


def _verify_new_ids(table: ParquetTable) -> None:
    """Check new event IDs for duplicates, including in partitions that are not being rewritten."""
    if compacted_commit := table.compacted_up_to():
        new_events = Probe.of(table.written_after(compacted_commit), EVENTS.key)
        if (
            duplicate_count := new_events.hits(table.keys()).count() - new_events.count
        ) > 0:
            raise CompactionError(
                f"{duplicate_count} events repeat another's event_id."
            )


def _verify_compacted_table(compacted: DataFrame, expected_rows: int) -> None:
    """Check that the written table has the expected row count and unique event IDs."""
    row_count, distinct_count = compacted.agg(
        count("*"), count_distinct("event_id")
    ).first()
    if row_count != expected_rows:
        raise CompactionError(
            f"{row_count} events were written, but {expected_rows} were read."
        )
    if distinct_count != row_count:
        raise CompactionError(
            f"{row_count - distinct_count} events repeat another's event_id."
        )
