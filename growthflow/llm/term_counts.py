"""Sparse counts of hashed terms, with one row per text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from growthflow.llm.batches import lengths_to_offsets, python_values
from growthflow.llm.training import sum_over


@dataclass(frozen=True)
class TermCounts:
    """A sparse matrix in CSR layout, holding each row's distinct ``terms`` and their ``counts``."""

    terms: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def pack(terms: np.ndarray) -> bytes:
        """Count the terms of one text and serialize the result for a binary column."""
        return (
            np.column_stack(np.unique(terms, return_counts=True))
            .astype("<i4")
            .tobytes()
        )

    @classmethod
    def unpack(cls, packed: pa.Array) -> "TermCounts":
        """Deserialize values produced by :meth:`pack` into a sparse matrix."""
        rows = python_values(packed)
        pairs = np.frombuffer(b"".join(rows), "<i4").reshape(-1, 2)
        return cls(
            pairs[:, 0],
            pairs[:, 1],
            lengths_to_offsets([len(row) // 8 for row in rows]),
        )


def inverse_document_frequency(examples: DataFrame, num_buckets: int) -> np.ndarray:
    """Compute each term's smoothed IDF from a packed ``terms`` column with at least one row."""

    def count_documents(batch: pa.RecordBatch) -> np.ndarray:
        terms = TermCounts.unpack(batch["terms"]).terms
        return np.append(np.bincount(terms, minlength=num_buckets), batch.num_rows)

    counts = sum_over(examples.select("terms"), count_documents)
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)
