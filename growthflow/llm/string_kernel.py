"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between words and a few landmarks.

Words are similar if they share length-3 subsequences, including start and end boundary markers.
An occurrence's weight decays with each skipped character, so inserting a letter into a word
down-weights its subsequences instead of destroying them, as it would its n-grams. Occurrences
that skip more than ``MAX_SKIPPED`` characters are dropped, keeping the cost linear in word length.
The kernel is the cosine similarity of the weight vectors, raised to a power to sharpen it.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from growthflow.llm.batches import (
    code_points,
    mix64,
    lengths_to_offsets,
    segment_ids,
    split_batch,
)

DECAY = 0.7
MAX_SKIPPED = 3
KERNEL_DEGREE = 3

# Each occurrence is bit-packed into one integer: word index, key and number of skipped characters.
_WORD_BITS, _KEY_BITS, _SKIP_BITS = 9, 52, 2
# A key is a hash of three characters, plus two high bits that flag the start and end markers.
_HASH_BITS = _KEY_BITS - 2
OPENS, CLOSES = 1 << _HASH_BITS, 2 << _HASH_BITS
_SUBSEQUENCE_OFFSETS = [(b, c) for c in range(2, MAX_SKIPPED + 3) for b in range(1, c)]
_COMMON = 256


class SubsequenceKernel:
    """Compares words with ``landmarks`` using an inverted index from subsequences to landmarks."""

    def __init__(self, landmarks: pa.Array) -> None:
        self._size = len(landmarks)
        landmark_ids, keys, weights = normalized_subsequences(landmarks)
        unique_keys, key_ids, counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        # The most frequent subsequences come first and are stored as rows of a dense matrix.
        ranking = np.argsort(-counts, kind="stable")
        ranking[:_COMMON].sort()
        key_ids = np.argsort(ranking)[key_ids]
        order = np.argsort(key_ids)
        is_common = key_ids < _COMMON
        dense = np.zeros((_COMMON, self._size))
        dense[key_ids[is_common], landmark_ids[is_common]] = weights[is_common]
        self._common = {np.float64: dense, np.float32: dense.astype(np.float32)}
        self._keys = pd.Index(unique_keys[ranking])
        self._counts = counts[ranking]
        self._starts = lengths_to_offsets(self._counts)
        self._landmark = landmark_ids[order]
        self._weights = weights[order]

    def blocks(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield row blocks of the kernel matrix between non-empty words and the landmarks."""
        for chunk in chunk_words(words):
            yield apply_kernel_degree(
                self.products(*normalized_subsequences(chunk), len(chunk))
            )

    def matrix(self, words: pa.Array) -> np.ndarray:
        """Return the full kernel matrix. Intended for small inputs."""
        return np.concatenate(
            [np.empty((0, self._size), np.float32), *self.blocks(words)]
        )

    def products(
        self, row_ids: np.ndarray, keys: np.ndarray, weights: np.ndarray, num_rows: int
    ) -> np.ndarray:
        """Return each sparse row's dot product with each landmark, in the dtype of ``weights``."""
        key_ids = self._keys.get_indexer(keys)
        common = np.flatnonzero((key_ids >= 0) & (key_ids < _COMMON))
        columns = key_ids[common]
        low, high = (columns.min(), columns.max() + 1) if len(columns) else (0, 0)
        dense = np.zeros((num_rows, high - low), weights.dtype)
        dense[row_ids[common], columns - low] = weights[common]
        sums = dense @ self._common[weights.dtype.type][low:high]

        rare = np.flatnonzero(key_ids >= _COMMON)
        offsets = lengths_to_offsets(self._counts[key_ids[rare]])
        segments = segment_ids(offsets)
        postings = (
            np.arange(len(segments))
            + (self._starts[key_ids[rare]] - offsets[:-1])[segments]
        )
        flat_indices = (row_ids[rare] * self._size)[segments] + self._landmark[postings]
        terms = weights[rare][segments] * self._weights[postings].astype(
            weights.dtype, copy=False
        )
        np.add.at(sums.ravel(), flat_indices, terms)
        return sums


def apply_kernel_degree(products: np.ndarray) -> np.ndarray:
    """Raise dot products to the power ``KERNEL_DEGREE``, in single precision."""
    return reduce(
        np.multiply, [products.astype(np.float32, copy=False)] * KERNEL_DEGREE
    )


def chunk_words(words: pa.Array) -> Iterator[pa.Array]:
    """Split words into chunks small enough for :func:`subsequences`."""
    return split_batch(words, 1 << 14, 1 << _WORD_BITS)


def normalized_subsequences(
    words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run :func:`subsequences` on one or more chunks and L2-normalize each word's weights."""
    results, offset = [], 0
    for chunk in chunk_words(words):
        word_ids, keys, weights = subsequences(chunk)
        results.append(
            (
                offset + word_ids,
                keys,
                weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
            )
        )
        offset += len(chunk)
    return tuple(map(np.concatenate, zip(*results)))


def subsequences(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index, key and weight of each word's distinct subsequences, for one chunk."""
    points, offsets = code_points(pc.binary_join_element_wise("<", words, ">", ""))
    word_ids = segment_ids(offsets)
    remaining = offsets[word_ids + 1] - np.arange(len(word_ids)) - 1
    first, second, third = (
        key_part(points, position) << _SKIP_BITS for position in range(3)
    )
    first |= word_ids << (_KEY_BITS + _SKIP_BITS)
    packed = [
        (first[:-c] ^ second[b : b - c] ^ third[c:] | (c - 2))[remaining[:-c] >= c]
        for b, c in _SUBSEQUENCE_OFFSETS
    ]
    occurrences = np.sort(np.concatenate(packed))
    pairs = occurrences >> _SKIP_BITS
    skipped = occurrences & ((1 << _SKIP_BITS) - 1)
    is_new = np.diff(pairs, prepend=-1) != 0
    weights = np.bincount(
        np.cumsum(is_new) - 1, (DECAY ** np.arange(MAX_SKIPPED + 1))[skipped]
    )
    unique_pairs = pairs[is_new]
    return unique_pairs >> _KEY_BITS, unique_pairs & ((1 << _KEY_BITS) - 1), weights


def key_part(points: np.ndarray, position: int) -> np.ndarray:
    """Hash code points for subsequence position 0, 1 or 2. A key is the XOR of its three parts."""
    hashes = (
        mix64(points.astype(np.uint64) * 3 + position) >> (64 - _HASH_BITS)
    ).astype(np.int64)
    return hashes | (points == ord("<")) * OPENS | (points == ord(">")) * CLOSES
