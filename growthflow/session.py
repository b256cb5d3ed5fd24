"""Spark session creation and local mode detection."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results. The time zone only aligns log and table timestamps.
# The last three reduce micro-batch overhead: generated code is compiled once and shared by all
# streams, and Python call sites are not captured when building expressions.
SETTINGS = {
    "spark.app.name": "growthflow",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session; the master and resources come from ``spark-submit``."""
    return SparkSession.builder.config(
        map={**SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"
