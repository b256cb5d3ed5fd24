"""Score alphabetic words and concatenated word pairs by weighted string kernel sums over landmarks.

Most adjacent word pairs are rare, so comparing every pair with all landmarks costs far more than
scoring the individual words. A cheap upper bound selects the pairs that need an exact score.

A pair's subsequences are those of the left word without its end marker, those of the right word
without its start marker, and at most 40 that cross the word boundary. Landmarks with positive
coefficients are split into groups. A part's similarity to a group is the weighted p-norm of its dot
products, where p is the kernel degree. By Minkowski's inequality, a pair's similarity is at most
the sum of its parts' similarities. Subsequence weights are non-negative, so the penalty from the
remaining landmarks is at least the sum of the two words' penalties, and the pair's squared norm is
at least the sum of its parts' squared norms.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from growthflow.llm.batches import code_points
from growthflow.llm.string_kernel import (
    CLOSES,
    DECAY,
    MAX_SKIPPED,
    OPENS,
    KERNEL_DEGREE,
    SubsequenceKernel,
    key_part,
    apply_kernel_degree,
    chunk_words,
    subsequences,
    normalized_subsequences,
)

_NUM_GROUPS = 32
_NUM_SLOTS = 1 << 18
_MAX_OFFSET = MAX_SKIPPED + 2
_PAIR_BATCH_SIZE = 8192
# Safety factor well above float32 rounding error, so that rounding never prunes a pair.
_SLACK = 1.001
# A word's profile as the left or right half of a pair. ``likeness`` is the similarity per group,
# rounded up to multiples of ``unit``; ``against`` is the penalty and ``square`` the squared norm.
_HALF_PROFILE_DTYPE = np.dtype(
    [
        ("likeness", "u1", _NUM_GROUPS),
        ("unit", "f4"),
        ("against", "f4"),
        ("square", "f4"),
    ]
)
_PROFILE_DTYPE = np.dtype(
    [("score", "f8"), ("left", _HALF_PROFILE_DTYPE), ("right", _HALF_PROFILE_DTYPE)]
)


class WordScorer:
    """Scores a word as the coefficient-weighted sum of its kernel values against ``landmarks``."""

    def __init__(self, landmarks: pa.Array, coefficients: np.ndarray) -> None:
        self._kernel = SubsequenceKernel(landmarks)
        self._coefficients = coefficients
        # Alphabetically adjacent landmarks share subsequences, which keeps the bound tight.
        sorted_indices = pc.sort_indices(landmarks).to_numpy()
        positive_indices = sorted_indices[coefficients[sorted_indices] > 0]
        self._pools = np.zeros((len(landmarks), _NUM_GROUPS + 1), np.float32)
        for group, members in enumerate(np.array_split(positive_indices, _NUM_GROUPS)):
            self._pools[members, group] = coefficients[members]
        self._pools[:, -1] = np.maximum(-coefficients, 0)

        # Subsequences that collide in a hash slot are summed, which can only raise the bound.
        landmark_indices, keys, weights = normalized_subsequences(landmarks)
        slots, slot_indices = np.unique(keys % _NUM_SLOTS, return_inverse=True)
        pooled = np.zeros((len(slots) + 1, _NUM_GROUPS))
        np.add.at(
            pooled,
            slot_indices + 1,
            weights[:, None] ** KERNEL_DEGREE * self._pools[landmark_indices, :-1],
        )
        self._likeness, self._unit = _quantize_to_bytes(
            pooled ** (1 / KERNEL_DEGREE), axis=None
        )
        self._row = np.zeros(_NUM_SLOTS, np.min_scalar_type(len(slots)))
        self._row[slots] = np.arange(len(slots)) + 1

    def scores(self, words: pa.Array, above: float) -> pa.Array:
        """Return each word's score, or ``-inf`` if its float32 upper bound is at most ``above``."""
        bound_coefficients = self._coefficients * np.where(
            self._coefficients > 0, _SLACK, 1
        )
        bounds = [np.empty(0)]
        for chunk in chunk_words(words):
            word_indices, keys, weights = normalized_subsequences(chunk)
            cosines = self._kernel.products(
                word_indices, keys, weights.astype(np.float32), len(chunk)
            )
            bounds.append(
                apply_kernel_degree(cosines) @ bound_coefficients.astype(np.float32)
            )
        candidate_indices = np.flatnonzero(np.concatenate(bounds) > above)
        exact_scores = [
            block @ self._coefficients
            for block in self._kernel.blocks(words.take(candidate_indices))
        ]
        scores = np.full(len(words), -np.inf)
        scores[candidate_indices] = np.concatenate([np.empty(0), *exact_scores])
        return pa.array(scores)

    def profiles(self, words: pa.Array) -> pa.Array:
        """Serialize each word's score and pair-bound terms to bytes for :func:`unpack_profiles`."""
        packed = pa.py_buffer(
            b"".join(self._profile(chunk).tobytes() for chunk in chunk_words(words))
        )
        return pa.Array.from_buffers(
            pa.binary(_PROFILE_DTYPE.itemsize), len(words), [None, packed]
        )

    def bounds(
        self, words: pa.Array, profiles: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the score of each concatenated word pair.

        Args:
            words: Alphabetic words.
            profiles: The unpacked profiles of ``words``.
            pairs: Two rows holding the indices of the left and right words.
        """
        suffixes, prefixes = _extract_boundary_chars(words)
        alphabet = np.arange(max(suffixes.max(initial=0), prefixes.max(initial=0)) + 1)
        key_parts = [
            (key_part(alphabet, position) % _NUM_SLOTS).astype(np.int32)
            for position in range(3)
        ]
        bounds = np.empty(pairs.shape[1])
        for start in range(0, len(bounds), _PAIR_BATCH_SIZE):
            left_indices, right_indices = pairs[:, start : start + _PAIR_BATCH_SIZE]
            boundary_chars = np.vstack(
                [
                    suffixes.take(left_indices, axis=0).T,
                    prefixes.take(right_indices, axis=0).T,
                ]
            )
            similarity, squared_norm = self._across(
                np.ascontiguousarray(boundary_chars, np.intp), key_parts
            )
            penalty = 0
            for half in (
                profiles.take(left_indices)["left"],
                profiles.take(right_indices)["right"],
            ):
                similarity += half["likeness"] * half["unit"][:, None]
                penalty = penalty + half["against"]
                squared_norm = squared_norm + half["square"]
            unnormalized_bound = np.maximum(
                _SLACK * np.einsum("ij->i", apply_kernel_degree(similarity)) - penalty,
                0,
            )
            bounds[start : start + _PAIR_BATCH_SIZE] = (
                unnormalized_bound / squared_norm ** (KERNEL_DEGREE / 2)
            )
        return bounds

    def _profile(self, words: pa.Array) -> np.ndarray:
        word_indices, keys, weights = subsequences(words)
        products = self._kernel.products(word_indices, keys, weights, len(words))
        squared_norm = np.bincount(word_indices, weights**2, len(words))
        profiles = np.zeros(len(words), _PROFILE_DTYPE)
        full_products = products.astype(np.float32)
        products *= np.maximum(squared_norm, 1)[:, None] ** -0.5
        profiles["score"] = np.einsum(
            "ij,j->i", apply_kernel_degree(products), self._coefficients
        )
        for half, marker in ((profiles["left"], CLOSES), (profiles["right"], OPENS)):
            marked_indices = np.flatnonzero((keys & marker) != 0)
            marked_word_indices = word_indices[marked_indices]
            marked_weights = weights[marked_indices].astype(np.float32)
            unmarked_products = self._kernel.products(
                marked_word_indices, keys[marked_indices], -marked_weights, len(words)
            )
            unmarked_products += full_products
            pooled = np.maximum(apply_kernel_degree(unmarked_products) @ self._pools, 0)
            half["likeness"], scale = _quantize_to_bytes(
                pooled[:, :-1] ** (1 / KERNEL_DEGREE), axis=1
            )
            half["unit"], half["against"] = scale.ravel(), pooled[:, -1]
            half["square"] = squared_norm - np.bincount(
                marked_word_indices, marked_weights**2, len(words)
            )
        return profiles

    def _across(
        self, boundary_chars: np.ndarray, key_parts: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a similarity upper bound and squared norm lower bound for cross-boundary subsequences.

        Each column of ``boundary_chars`` holds the characters around one word boundary.
        ``key_parts`` holds each character's contribution to the hash slot, per subsequence position.
        """
        first, second, third = (part[boundary_chars] for part in key_parts)
        similarity = np.zeros((boundary_chars.shape[1], _NUM_GROUPS), np.float32)
        squared_norm = 0
        is_present = boundary_chars > 0
        for span in range(2, _MAX_OFFSET + 1):
            begin = slice(_MAX_OFFSET - span, _MAX_OFFSET)
            end = slice(_MAX_OFFSET, _MAX_OFFSET + span)
            outer_hash = first[begin] ^ third[end]
            weight = DECAY ** (span - 2)
            quantized_sum = np.zeros(similarity.shape, np.uint16)
            for offset in range(1, span):
                for rows in self._row.take(outer_hash ^ second[offset:][begin]):
                    quantized_sum += self._likeness.take(rows, axis=0)
            similarity += quantized_sum * np.float32(weight * self._unit.item())
            squared_norm += (
                (span - 1)
                * weight**2
                * (is_present[begin] & is_present[end]).sum(axis=0)
            )
        return similarity, squared_norm


def unpack_profiles(packed: pa.Array) -> np.ndarray:
    """Unpack profiles into a structured array that includes each word's ``score``."""
    byte_offset = packed.offset * _PROFILE_DTYPE.itemsize
    return np.frombuffer(packed.buffers()[1], _PROFILE_DTYPE, len(packed), byte_offset)


def _extract_boundary_chars(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's trailing and leading code points, zero-padded past its start or end marker."""
    padding = "\0" * (_MAX_OFFSET - 1)
    points, offsets = code_points(
        pc.binary_join_element_wise(f"{padding}<", words, f">{padding}", "")
    )
    window_starts = offsets[1:] - 2 * _MAX_OFFSET, offsets[:-1] + _MAX_OFFSET
    return tuple(
        points[starts[:, None] + np.arange(_MAX_OFFSET)] for starts in window_starts
    )


def _quantize_to_bytes(
    values: np.ndarray, axis: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Quantize to uint8 along an axis, rounding up, and return the quantized values and the scale."""
    scale = values.max(axis, keepdims=True, initial=1e-9) / 254
    return np.ceil(values / scale).astype(np.uint8), scale
