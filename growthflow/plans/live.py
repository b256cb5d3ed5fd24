"""Queries that run streaming jobs once over all available messages."""

from pyspark.sql import DataFrame, SparkSession

from growthflow.operators.windows import compare_window_counts
from growthflow.plans.runs import run_until_drained, with_new_flag
from growthflow.schemas import EVENTS, MESSAGES, WINDOWS
from growthflow.sinks.warehouse import Warehouse
from growthflow.sources.folder import stream_table
from growthflow.streaming import windows
from growthflow.streaming.arrivals import read_arrivals, start_arrivals
from growthflow.streaming.ingest import start_ingest
from growthflow.streaming.notices import NOTICES, start_churn_notices
from growthflow.streaming.processor import run_processor
from growthflow.streaming.runtime import StreamContext, await_all
from growthflow.streaming.sessions import SESSIONS, start_sessions
from growthflow.streaming.summary import read_summary, start_summary


def stream_window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write finalized 10-minute windows to a copy of the window table and flag the new rows."""
    warehouse = run_until_drained(
        spark, data_dir, windows.start_window_activity, WINDOWS
    )
    return with_new_flag(warehouse, WINDOWS)


def run_stream_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate empty event and window tables from one stream and compare counts per window."""
    warehouse = Warehouse.temporary(spark, data_dir)
    run_processor(
        stream_table(spark, data_dir, MESSAGES), StreamContext.drain(warehouse)
    )
    return compare_window_counts(
        warehouse.table(EVENTS).read(), warehouse.table(WINDOWS).read()
    )


def stream_window_exact_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized 10-minute windows with exact distinct login counts instead of estimates."""
    warehouse = run_until_drained(spark, data_dir, windows.start_exact_activity)
    return warehouse.table(windows.EXACT_WINDOWS).read()


def stream_sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity over 10-minute sliding windows with a 1-minute slide."""
    warehouse = run_until_drained(spark, data_dir, windows.start_sliding_activity)
    return warehouse.table(windows.SLIDING_WINDOWS).read()


def stream_repo_contributor_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished windows per repository that count human contributions only, and each once."""
    warehouse = run_until_drained(spark, data_dir, windows.start_repo_activity)
    return warehouse.table(windows.REPO_WINDOWS).read()


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized user sessions with multiple events at most ten minutes apart."""
    return run_until_drained(spark, data_dir, start_sessions).table(SESSIONS).read()


def stream_contributor_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first message and status of each contributor-month not yet in the event table."""
    return read_arrivals(run_until_drained(spark, data_dir, start_arrivals, EVENTS))


def stream_churn_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn notices emitted at month close and retractions caused by late events."""
    return (
        run_until_drained(spark, data_dir, start_churn_notices, EVENTS)
        .table(NOTICES)
        .read()
    )


def stream_growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the messages and incrementally update the monthly summary from the new events."""
    warehouse = run_until_drained(spark, data_dir, start_ingest, EVENTS)
    await_all(start_summary(StreamContext.drain(warehouse)))
    return read_summary(warehouse)
