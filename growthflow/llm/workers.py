"""Helpers for running this package's code in Spark's Python workers."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from growthflow.llm.batches import MEGABYTE, split_batch
from growthflow.llm.text import text_or_empty

CHUNK_BYTES = 4 * MEGABYTE

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_IMPORT_ROOT = str(Path(__file__).resolve().parents[2])


def configure_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already set, and add this package to the workers' path.

    Adding the driver's import root to ``PYTHONPATH`` lets workers run from an uninstalled checkout.
    Executors on other machines need the package installed or shipped with ``--py-files``.
    """
    spark.conf.set(
        _MAX_BATCH_BYTES_CONF,
        spark.conf.get(_MAX_BATCH_BYTES_CONF, str(CHUNK_BYTES * 3 // 4)),
    )
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _IMPORT_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _IMPORT_ROOT])


def arrow_batch_udf(return_type: str) -> Callable[[Callable], Callable[..., Column]]:
    """Configure the workers and return a decorator that wraps a function as an Arrow UDF."""
    configure_workers(SparkSession.active())
    return arrow_udf(return_type)


def map_chunks(
    function: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
    run_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply a function to chunks of a non-null string or binary column, never splitting a value.

    The worker emits each chunk's results before starting the next, which bounds its memory use.
    """

    @arrow_batch_udf(return_type)
    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in (
            chunk for batch in batches for chunk in split_batch(batch, run_bytes)
        ):
            yield function(chunk)
            pa.default_memory_pool().release_unused()

    return process_chunks(values)


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    run_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply :func:`map_chunks` to a text column, treating nulls as empty strings."""
    return map_chunks(function, text_or_empty(text), return_type, run_bytes)
