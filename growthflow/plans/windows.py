"""Batch queries for windowed activity and audits of the streaming windows."""

from pyspark.sql import DataFrame, SparkSession

from growthflow.operators import delivery_audit, windows
from growthflow.operators.bursts import bursts
from growthflow.operators.messages import timed_messages
from growthflow.schemas import EVENTS, MESSAGES
from growthflow.sources.folder import read_table


def rebuild_window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute exact 10-minute window counts from all live events, including late arrivals."""
    return windows.exact_windows(read_table(spark, data_dir, EVENTS))


def window_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect 10-minute windows with volume spikes relative to the preceding 24 hours."""
    return windows.detect_spikes(read_table(spark, data_dir, EVENTS))


def activity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bursts of human activity per repository and their contributor concentration."""
    return bursts(read_table(spark, data_dir, EVENTS))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that reach the event table but arrive too late for the streaming windows."""
    return delivery_audit.find_late_messages(read_table(spark, data_dir, MESSAGES))


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of messages the streaming windows would drop at each watermark delay."""
    return delivery_audit.losses_by_watermark_delay(
        read_table(spark, data_dir, MESSAGES)
    )


def approx_window_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of the streaming active user estimate against the exact count."""
    return windows.estimate_errors(
        timed_messages(read_table(spark, data_dir, MESSAGES))
    )
