"""Queries for ingesting messages and history rows into the event table."""

from pyspark.sql import DataFrame, SparkSession

from growthflow.jobs import quarantine
from growthflow.operators import delivery_audit, timeline
from growthflow.operators.messages import decode
from growthflow.plans.runs import run_until_drained, with_new_flag
from growthflow.schemas import EVENT_FIELDS, EVENTS, HISTORY, MESSAGES
from growthflow.sinks.warehouse import Warehouse
from growthflow.sources.folder import read_table
from growthflow.streaming.dedup import read_unique_events, start_dedup
from growthflow.streaming.ingest import start_ingest


def parse_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into typed event columns, with nulls for unparseable fields."""
    return decode(read_table(spark, data_dir, MESSAGES)).select(
        "msg_offset", *EVENT_FIELDS
    )


def ingest_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages into a copy of the event table, and return it with new rows flagged."""
    return with_new_flag(
        run_until_drained(spark, data_dir, start_ingest, EVENTS), EVENTS
    )


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events using one week of streaming state, without a table lookup."""
    return read_unique_events(run_until_drained(spark, data_dir, start_dedup))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages and return them with their rejection reasons."""
    warehouse = Warehouse.temporary(spark, data_dir)
    quarantine.quarantine_messages(
        decode(read_table(spark, data_dir, MESSAGES)), warehouse
    )
    return warehouse.table(quarantine.BAD_MESSAGES).read()


def quarantine_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine history rows that a backfill would reject and return them with the reasons."""
    warehouse = Warehouse.temporary(spark, data_dir)
    quarantine.quarantine_history(read_table(spark, data_dir, HISTORY), warehouse)
    return warehouse.table(quarantine.BAD_HISTORY).read()


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redelivered or already stored event IDs and flag conflicting duplicates."""
    return delivery_audit.find_duplicate_ids(
        read_table(spark, data_dir, MESSAGES), read_table(spark, data_dir, EVENTS)
    )


def ingest_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, rejected, duplicate and inserted messages per 30-second batch."""
    return delivery_audit.batch_counts(
        read_table(spark, data_dir, MESSAGES), read_table(spark, data_dir, EVENTS)
    )


def unified_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored events, messages and backfilled history into a timeline tagged by source."""
    tables = [read_table(spark, data_dir, spec) for spec in (EVENTS, MESSAGES, HISTORY)]
    return timeline.merge_event_sources(*tables)
