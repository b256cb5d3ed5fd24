"""Word shingle sets and MinHash signatures.

Text is split on ASCII whitespace, with only A to Z lowercased. A text shorter than the shingle size
yields one shingle, and a text without words yields none. Shingles are represented as 64-bit hashes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from xxhash import xxh3_128_digest

from growthflow.llm.batches import (
    MEGABYTE,
    Words,
    matrix_to_binary_array,
    to_list_array,
    mix64,
    ngram_hashes,
    lengths_to_offsets,
)
from growthflow.llm.workers import map_texts

# Sized so that a chunk's shingles stay in the CPU cache across repeated hashing passes.
_CHUNK_BYTES = MEGABYTE


def shingle_set(text: Column | str, shingle_words: int) -> Column:
    """Return the distinct shingles of ``shingle_words`` words as ``array<long>``."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingles, offsets = _compute_shingle_sets(texts, shingle_words)
        return to_list_array(shingles.view(np.int64), offsets)

    return map_texts(compute_shingles, text, "array<long>", _CHUNK_BYTES)


def fingerprint(text: Column | str, shingle_words: int, num_hashes: int) -> Column:
    """Return a fingerprint struct for the text's set of shingles of ``shingle_words`` words.

    The struct holds ``n_shingles``, a 128-bit ``digest`` that is equal for equal sets, and a
    ``signature`` with one byte of the minimum hash for each of ``num_hashes`` hash functions. Two
    signatures match at a given position with probability at least the sets' Jaccard similarity.
    """
    seeds = mix64(np.arange(1, num_hashes + 1, dtype=np.uint64))
    multipliers = (seeds >> 32).astype(np.uint32) | 1
    increments = seeds.astype(np.uint32)

    def compute_fingerprints(texts: pa.Array) -> pa.StructArray:
        shingles, offsets = _compute_shingle_sets(texts, shingle_words)
        sizes = np.diff(offsets)
        shingles_u32 = shingles.astype(np.uint32)
        non_empty = np.flatnonzero(sizes)
        hashed = np.empty_like(shingles_u32)
        signatures = np.zeros((len(texts), num_hashes), np.uint8)
        for i in range(num_hashes):
            np.multiply(shingles_u32, multipliers[i], out=hashed)
            hashed += increments[i]
            signatures[non_empty, i] = (
                np.minimum.reduceat(hashed, offsets[non_empty]) & 0xFF
            )
        digests = list(map(xxh3_128_digest, np.split(shingles, offsets[1:-1])))
        fields = [
            pa.array(sizes),
            pa.array(digests),
            matrix_to_binary_array(signatures),
        ]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "digest", "signature"])

    return_type = "struct<n_shingles: long, digest: binary, signature: binary>"
    return map_texts(compute_fingerprints, text, return_type, _CHUNK_BYTES)


def _compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles in one flat array, with per-text offsets."""
    words = Words.of(pc.ascii_lower(texts))
    *_, hashes = ngram_hashes(words.hashes(), words.offsets, shingle_words)
    sets = []
    for start, stop in zip(words.offsets, words.offsets[1:]):
        ordered = np.sort(
            hashes[max(start, min(start + shingle_words, stop) - 1) : stop]
        )
        sets.append(np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]))
    return np.concatenate(sets), lengths_to_offsets(
        [len(shingles) for shingles in sets]
    )
