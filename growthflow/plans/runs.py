"""Helpers for running a streaming job once over a data directory without modifying it."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from growthflow.schemas import MESSAGES, TableSpec
from growthflow.sinks.warehouse import Warehouse
from growthflow.sources.folder import stream_table
from growthflow.streaming.runtime import StreamContext, await_all


def run_until_drained(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[DataFrame, StreamContext], StreamingQuery],
    *seed_tables: TableSpec,
) -> Warehouse:
    """Process all available messages in a temporary warehouse seeded with ``seed_tables``."""
    warehouse = Warehouse.temporary(spark, data_dir, *seed_tables)
    await_all(
        start_query(
            stream_table(spark, data_dir, MESSAGES), StreamContext.drain(warehouse)
        )
    )
    return warehouse


def with_new_flag(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Read a table, flag rows written after seeding as ``is_new`` and drop the write timestamp."""
    df = warehouse.parquet_table(spec).read_with_commit()
    return df.withColumn("is_new", col("commit") > 0).drop("commit", spec.stamp)
