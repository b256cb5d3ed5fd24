"""Shared training utilities: bounded sampling, distributed aggregation and model persistence."""

import io
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import fields
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64

from growthflow.llm.batches import python_values
from growthflow.llm.text import text_or_empty
from growthflow.llm.workers import map_texts
from growthflow.operators.joins import join_lookup
from growthflow.scratch import cached, materialize

# The shard count is fixed regardless of cluster size, so that training is reproducible.
NUM_SHARDS = 8
_SUM_BATCH_ROWS = 1024


def sample_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample at most ``max_examples`` labelled documents, balancing the labels as far as possible.

    Sampling is deterministic by id, and only the sampled texts are shuffled. Rows with a null id
    or label, and labels without a matching document, are dropped. If an id has multiple labels or
    texts, the maximum is used.

    Args:
        docs: Input documents.
        labels: ``doc_id`` and ``label``.
        max_examples: Maximum sample size, which also bounds the size of the broadcast.

    Returns:
        ``text``, ``label``, the label's ``population`` among all labelled documents, and a ``key``
        that is a hash of the text. The result is materialized and has one partition per shard.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    deduplicated = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    matched = deduplicated.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    populations = matched.groupBy("label").agg(count("*").alias("population"))
    # Approximate each document's rank within its label, in pseudorandom order.
    rank = pmod(xxhash64("doc_id"), lit(2**52)) / 2**52 * col("population")
    candidates = join_lookup(matched, populations, ["label"], ["doc_id"]).filter(
        rank < 2 * max_examples
    )
    sampled = candidates.orderBy(rank, "doc_id").limit(max_examples)

    texts = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    text = F.max(text_or_empty()).alias("text")
    examples = texts.groupBy("doc_id", "label", "population").agg(text)
    keyed = examples.select(
        "text", "label", "population", xxhash64("text").alias("key")
    )
    return repartition_into_shards(materialize(keyed.coalesce(NUM_SHARDS)), col("key"))


def repartition_into_shards(rows: DataFrame, key: Column) -> DataFrame:
    """Repartition a sample into ``NUM_SHARDS`` partitions by an integer key."""
    return rows.repartitionById(NUM_SHARDS, pmod(key, lit(NUM_SHARDS)).cast("int"))


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache features on the executors for repeated passes; lost partitions are recomputed.

    Caching is eager, so that no task needs one Python worker for features and another for a pass.
    """
    with cached(rows):
        rows.count()
        yield rows


def sum_over(
    rows: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-size arrays that ``batch_fn`` returns per batch. ``rows`` must not be empty."""

    def partial_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            b[n : n + _SUM_BATCH_ROWS]
            for b in batches
            for n in range(0, len(b), _SUM_BATCH_ROWS)
        )
        total = sum(batch_fn(chunk).astype(np.float64) for chunk in chunks)
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = (
        rows.coalesce(NUM_SHARDS).mapInArrow(partial_sum, "total binary").collect()
    )
    return np.sum([np.frombuffer(row.total) for row in partial_sums], axis=0)


def compute_label_weights(examples: DataFrame) -> dict[Any, float]:
    """Return each label's inverse sampling rate: labelled documents per sampled example."""
    weight = (F.max("population") / count("*")).alias("weight")
    return dict(examples.groupBy("label").agg(weight).collect())


def as_matrix(rows: pa.Array, storage_dtype: type = np.float32) -> np.ndarray:
    """Deserialize equal-length binary float vectors into a float32 matrix."""
    values = np.frombuffer(b"".join(python_values(rows)), storage_dtype)
    return values.astype(np.float32).reshape(len(rows), -1)


class Model:
    """Base for dataclasses of arrays whose size depends on hyperparameters, not on the data."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a Parquet table. The path must not already exist."""
        buffer = io.BytesIO()
        np.savez_compressed(
            buffer, **{f.name: getattr(self, f.name) for f in fields(self)}
        )
        spark.createDataFrame(pa.table({"arrays": [buffer.getvalue()]})).write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        arrays = np.load(io.BytesIO(spark.read.parquet(path).first().arrays))
        return cls(**{name: array[()] for name, array in arrays.items()})

    def _column(
        self,
        batch_fn: Callable[[Self, pa.Array], pa.Array],
        text: Column | str,
        return_type: str,
    ) -> Column:
        """Broadcast the model and apply it to chunks of texts that fit in a worker's memory."""
        model = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(lambda texts: batch_fn(model.value, texts), text, return_type)
