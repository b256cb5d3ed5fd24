"""Queries that parse and audit logged polls of the events feed and publish messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from growthflow.operators import feed, feed_audit
from growthflow.schemas import EVENT_FIELDS, EVENTS, MESSAGES, POLLS
from growthflow.sinks.warehouse import Warehouse
from growthflow.sources.folder import read_table, stream_table
from growthflow.streaming.publisher import PUBLISHED, start_publisher
from growthflow.streaming.runtime import StreamContext, await_all


def publish_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the publisher over the polls and return the published messages, one per event."""
    warehouse = Warehouse.temporary(spark, data_dir)
    await_all(
        start_publisher(
            stream_table(spark, data_dir, POLLS), StreamContext.drain(warehouse)
        )
    )
    published = warehouse.table(PUBLISHED).read()
    return published.select(*EVENT_FIELDS, "poll_id", col("value").cast("string"))


def flatten_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten feed pages to one row per element, including duplicates and incomplete records."""
    elements = feed.explode_pages(feed.parse_pages(read_table(spark, data_dir, POLLS)))
    return elements.select("poll_id", "element_no", *EVENT_FIELDS)


def poll_new_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and new event count of each poll."""
    return feed_audit.poll_outcomes(read_table(spark, data_dir, POLLS))


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly polling errors, timeouts and rate-limit headroom to diagnose feed gaps."""
    return feed_audit.hourly_health(read_table(spark, data_dir, POLLS))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive pages with no overlap, where events may have been missed."""
    return feed_audit.page_gaps(read_table(spark, data_dir, POLLS))


def feed_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely repository renames, where the polled and reported names differ."""
    return feed_audit.redirects(read_table(spark, data_dir, POLLS))


def unpublished_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed events missing from both the message log and the event table."""
    tables = [read_table(spark, data_dir, spec) for spec in (POLLS, MESSAGES, EVENTS)]
    return feed_audit.unpublished_events(*tables)
