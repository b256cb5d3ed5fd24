"""Materialization and caching of reused intermediate results, tolerant of executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from growthflow.files import Folder
from growthflow.session import is_local

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    If none is set, a local session falls back to a temporary directory; any other session raises.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="growthflow-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty checkpoint subdirectory that lasts until the application exits."""
    return Folder(spark, get_checkpoint_dir(spark)).temporary_child(
        f"growthflow-{label}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch directory as Parquet and read it back.

    This truncates the lineage. It also gives Spark accurate size statistics, so later joins can
    choose correctly between a broadcast and a shuffle.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'rows')}/data"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute the named aggregates in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *[m.alias(name) for name, m in metrics.items()])
    )
    return materialized_df, observation.get


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block; lost partitions are recomputed."""
    if df.is_cached:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
