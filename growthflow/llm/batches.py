"""Vectorized helpers that process text batches as flat arrays in Python workers.

Each batch is tokenized once. Per-word values are then computed once per distinct word and
gathered by index for each occurrence.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

MEGABYTE = 1 << 20


def split_batch(
    texts: pa.Array, max_bytes: int, max_rows: int = 1 << 16
) -> Iterator[pa.Array]:
    """Split a batch into slices to bound worker memory. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield texts[start:stop]
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list array; the inverse of :func:`to_list_array`."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row to bytes."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def python_values(strings: pa.Array) -> np.ndarray:
    """Convert Arrow strings or bytes to Python objects, much faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False)


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of Unicode code points and each string's offset into it."""
    points = np.frombuffer("".join(python_values(strings)).encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets(pc.utf8_length(strings).to_numpy())


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = python_values(strings.cast(pa.binary()))
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def ngram_hashes(
    symbols: np.ndarray, offsets: np.ndarray, max_order: int
) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each position, for n from 1 to ``max_order``.

    N-grams are truncated at the start of their segment.
    """
    starts = offsets[:-1][np.diff(offsets) > 0]
    hashes = np.zeros(len(symbols), np.uint64)
    for _ in range(max_order):
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[starts] = 0
        hashes = mix64(prefix_hashes + symbols)
        yield hashes


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, split on ASCII whitespace.

    Attributes:
        vocabulary: The distinct words.
        codes: The vocabulary index of each word occurrence, in text order.
        offsets: The start offset of each text in ``codes``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. The input must not contain nulls."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets
        )._without_empty()

    def respelled(self, replacements: pa.Array) -> "Words":
        """Replace each vocabulary entry, merging duplicates and dropping empty words."""
        encoded = replacements.dictionary_encode()
        codes = encoded.indices.to_numpy()[self.codes]
        return Words(encoded.dictionary, codes, self.offsets)._without_empty()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence."""
        return string_hashes(self.vocabulary)[self.codes]

    def _without_empty(self) -> "Words":
        empty_indices = np.flatnonzero(self.codes == self.vocabulary.index("").as_py())
        offsets = self.offsets - np.searchsorted(empty_indices, self.offsets)
        return Words(self.vocabulary, np.delete(self.codes, empty_indices), offsets)


class BoundedCache:
    """Memoizes an expensive function over arrays of distinct strings, up to a size limit."""

    def __init__(
        self, function: Callable[[pa.Array], pa.Array], max_bytes: int = 16 * MEGABYTE
    ):
        self._function = function
        self._max_bytes = max_bytes
        self._strings = pa.array([], pa.string())
        self._results = function(self._strings)

    def __call__(self, strings: pa.Array) -> pa.Array:
        # Build the hash table from the input, which is usually smaller than the cache.
        input_indices = pc.index_in(self._strings, strings)
        result_indices = np.full(len(strings), -1)
        result_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        miss_indices = np.flatnonzero(result_indices < 0)
        result_indices[miss_indices] = len(self._strings) + np.arange(len(miss_indices))
        uncached = strings.take(miss_indices)
        results = pa.concat_arrays([self._results, self._function(uncached)])
        if self._strings.nbytes + uncached.nbytes + results.nbytes <= self._max_bytes:
            self._strings, self._results = (
                pa.concat_arrays([self._strings, uncached]),
                results,
            )
        return results.take(result_indices)
