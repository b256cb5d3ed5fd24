"""Quality scoring with a k-nearest-neighbours classifier in a latent semantic space.

Each text is a bag of hashed terms, weighted by the square root of their count and by IDF. A word
yields three features: the word itself, its shape (``Aa,`` for ``Then,``), and the distance to its
previous occurrence, which captures repetition. The latent space comes from a truncated SVD of the
labelled texts. The labelled vectors are broadcast, and documents are compared with all of them, one
block at a time. The search is brute force, with no index or approximation.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from growthflow.llm.batches import (
    Words,
    matrix_to_binary_array,
    mix64,
    segment_ids,
    string_hashes,
)
from growthflow.llm.term_counts import TermCounts, inverse_document_frequency
from growthflow.llm.training import (
    Model,
    as_matrix,
    held,
    compute_label_weights,
    sample_examples,
    sum_over,
)
from growthflow.llm.workers import arrow_batch_udf, map_texts

_BLOCK_ROWS = 256
_POWER_ITERATIONS = 4
_WORD_SHAPE_RULES = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\pM]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\pN+", "0"),
)


@dataclass(frozen=True, eq=False)
class QualityClassifier(Model):
    """A k-NN model made up of the latent projection and the embedded training examples.

    Attributes:
        projection: Each term's latent coordinates, scaled by its IDF.
        vectors: Unit-length embeddings of the training examples.
        labels: The label of each example.
        weights: The number of labelled documents each example represents.
        neighbours: The number of nearest neighbours that vote.
    """

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    neighbours: int

    def score(self, text: Column | str = "text") -> Column:
        """Return the cosine-weighted fraction of a text's nearest neighbours that have label 1.

        Examples tied with the k-th neighbour also vote. A text with no similar examples, such as a
        null or empty one, gets the class prior. If the model has no examples, the score is 0.5.
        """
        return self._column(type(self)._score, text, "double")

    def _score(self, texts: pa.Array) -> pa.Array:
        if not len(self.labels):
            return pa.repeat(0.5, len(texts))
        blocks = _embed(_count_terms(texts, len(self.projection)), self.projection)
        return pa.array(np.concatenate(list(map(self._vote, blocks))))

    def _vote(self, block: np.ndarray) -> np.ndarray:
        # Round from float64 so that a cosine does not depend on the text's position in the block.
        cosines = (block @ self.vectors.T).astype(np.float32)
        kth = -min(self.neighbours, len(self.labels))
        min_cosine = np.maximum(
            np.partition(cosines, kth)[:, [kth]], np.finfo(np.float32).tiny
        )
        row_idx, example_idx = np.nonzero(cosines >= min_cosine)
        votes = cosines[row_idx, example_idx] * self.weights[example_idx]
        total_votes = np.bincount(row_idx, votes, len(cosines))
        positive_votes = np.bincount(
            row_idx, votes * self.labels[example_idx], len(cosines)
        )
        prior = np.full(len(cosines), np.average(self.labels, weights=self.weights))
        return np.divide(positive_votes, total_votes, out=prior, where=total_votes > 0)


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 32,
    neighbours: int = 15,
    buckets: int = 4096,
) -> QualityClassifier:
    """Fit the latent space on labelled documents and embed them in it.

    Args:
        docs: Input documents.
        labels: ``doc_id`` and ``label``, 1 for good and 0 for bad. Other rows are ignored.
        max_examples: Maximum number of training documents. Their vectors, of ``dimensions`` floats
            each, are collected to the driver and broadcast.
        dimensions: Dimensionality of the latent space.
        neighbours: Number of nearest neighbours that vote on a document.
        buckets: Number of hash buckets for terms.
    """
    sample = sample_examples(docs, labels.filter(col("label").isin(0, 1)), max_examples)
    label_weights = compute_label_weights(sample)
    if not label_weights:
        return QualityClassifier(*[np.empty(0)] * 4, neighbours)
    terms = map_texts(lambda texts: _count_terms(texts, buckets), "text", "binary")

    @arrow_batch_udf("binary")
    def embed(packed_counts: pa.Array) -> pa.Array:
        return matrix_to_binary_array(
            np.concatenate(list(_embed(packed_counts, projection)), dtype=np.float32)
        )

    with held(sample.select("key", "label", terms.alias("terms"))) as examples:
        idf = inverse_document_frequency(examples, buckets)
        projection = idf[:, None] * _compute_svd_basis(examples, idf, dimensions)
        embedded = examples.select(
            "key", "label", embed("terms").alias("vector")
        ).toArrow()
    embedded = embedded.sort_by("key")
    example_labels = embedded["label"].to_numpy()
    vectors = as_matrix(embedded["vector"].combine_chunks())
    weights = np.array([label_weights[label] for label in example_labels])
    return QualityClassifier(projection, vectors, example_labels, weights, neighbours)


def _compute_svd_basis(
    examples: DataFrame, idf: np.ndarray, dimensions: int
) -> np.ndarray:
    """Find a basis for the TF-IDF matrix's top right singular vectors by subspace iteration."""
    basis = np.random.default_rng(0).standard_normal((len(idf), dimensions), np.float32)

    def compute_gram_product(batch: pa.RecordBatch) -> np.ndarray:
        blocks = (
            _normalize_rows(block * idf)
            for block in _iter_dense_blocks(batch["terms"], len(idf))
        )
        return sum(block.T @ (block @ basis) for block in blocks)

    for _ in range(_POWER_ITERATIONS):
        product = sum_over(examples.select("terms"), compute_gram_product).reshape(
            basis.shape
        )
        basis = np.linalg.qr(product)[0].astype(np.float32)
    return basis


def _count_terms(texts: pa.Array, buckets: int) -> pa.Array:
    words = Words.of(texts)
    shapes = words.vocabulary
    for pattern, replacement in _WORD_SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    hashes = string_hashes(pc.utf8_lower(words.vocabulary)), mix64(
        string_hashes(shapes)
    )
    word_terms, shape_terms = ((values % buckets).astype(np.int32) for values in hashes)

    def pack_counts(codes: np.ndarray) -> bytes:
        occurrences = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes)))
        distances = np.diff(occurrences)[np.diff(occurrences >> 32) == 0]
        recency = np.log2(distances).astype(np.int32) % buckets
        return TermCounts.pack(
            np.concatenate([word_terms[codes], shape_terms[codes], recency])
        )

    return pa.array(
        map(pack_counts, np.split(words.codes, words.offsets[1:-1])), pa.binary()
    )


def _iter_dense_blocks(packed_counts: pa.Array, buckets: int) -> Iterator[np.ndarray]:
    """Yield the square roots of the term counts in dense blocks of at most ``_BLOCK_ROWS`` rows."""
    for start in range(0, len(packed_counts), _BLOCK_ROWS):
        rows = TermCounts.unpack(packed_counts[start : start + _BLOCK_ROWS])
        block = np.zeros((len(rows.offsets) - 1, buckets))
        block[segment_ids(rows.offsets), rows.terms] = np.sqrt(rows.counts)
        yield block


def _embed(packed_counts: pa.Array, projection: np.ndarray) -> Iterator[np.ndarray]:
    return (
        _normalize_rows(block @ projection)
        for block in _iter_dense_blocks(packed_counts, len(projection))
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
