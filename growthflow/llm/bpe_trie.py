"""Batch byte-pair encoding (BPE) using a single depth-first traversal of a word trie.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that encoding their concatenation yields the same two tokens. The encoding of a prefix is
therefore determined by its last token: the only token ending there that is compatible with the last
token of the preceding text. Each trie node computes its last token from those of its ancestors, so
the work is shared by all words with that prefix.
"""

import math
from array import array
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from growthflow.llm.batches import (
    code_points,
    to_list_array,
    segment_positions,
    segment_ids,
)

# Bytes map to code points below this value, so adding it marks the last byte of a word.
_WORD_END = 0x200
_CACHE_SIZE = 1 << 17


@dataclass(frozen=True)
class Trie:
    """A trie stored as a sequence of nodes in depth-first order.

    Attributes:
        depths: The prefix length of each node. A node's parent is the closest preceding node one
            level up.
        symbols: The last symbol of each node's prefix.
        ends: Whether each node's prefix is a complete word.
        ranks: The index of each input word in sorted order.
    """

    depths: np.ndarray
    symbols: str
    ends: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, mark_ends: bool) -> "Trie":
        """Build a trie from distinct, non-empty words by comparing neighbours in sorted order."""
        order = pc.sort_indices(words)
        chars, offsets = code_points(words.take(order))
        word_ids = segment_ids(offsets)
        positions = segment_positions(offsets)
        lengths = np.diff(offsets)
        is_last = positions == lengths[word_ids] - 1
        chars = chars + np.uint32(_WORD_END * mark_ends) * is_last

        prev_lengths = np.insert(lengths, 0, 0)[word_ids]
        prev_word_chars = chars[np.arange(len(word_ids)) - prev_lengths]
        matches_prev = (positions < prev_lengths) & (chars == prev_word_chars)
        mismatch_counts = np.cumsum(np.insert(~matches_prev, 0, False))
        is_new = mismatch_counts[1:] > mismatch_counts[offsets[word_ids]]
        symbols = chars[is_new].astype("<u4").tobytes().decode("utf-32-le")
        return cls(
            positions[is_new] + 1,
            symbols,
            is_last[is_new],
            np.argsort(order.to_numpy()),
        )


class Merges:
    """BPE merge rules, indexed for looking up the last token of a prefix.

    Args:
        ids: Mapping from token to token id.
        merges: Token pairs in merge order.
        word_end: Optional end-of-word suffix that marks the last token of a word.
    """

    def __init__(
        self,
        ids: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_end: str = "",
    ) -> None:
        self._mark_ends = bool(word_end)
        self._rank_of_pair: dict[tuple[int, int], int] = {}
        self._made_of: dict[int, tuple[int, int, int]] = {}
        id_to_text = {ids[text]: text for text in ids if len(text) == 1}
        if word_end:
            id_to_text |= {
                ids[s + word_end]: chr(ord(s) + _WORD_END) for s in id_to_text.values()
            }
        reachable = set(id_to_text)
        for rank, (left_text, right_text) in enumerate(merges):
            left, right, token = (
                ids[left_text],
                ids[right_text],
                ids[left_text + right_text],
            )
            if token in id_to_text or left not in id_to_text or right not in id_to_text:
                raise ValueError(
                    f"Merge {rank} does not make a new token from earlier ones."
                )
            if {left, right} <= reachable and self._stay_apart(left, right):
                reachable.add(token)
            id_to_text[token] = id_to_text[left] + id_to_text[right]
            self._rank_of_pair[left, right], self._made_of[token] = rank, (
                rank,
                left,
                right,
            )
        self._tokens = {
            id_to_text[token]: (token, len(id_to_text[token])) for token in reachable
        }
        self._beginnings = {s[:stop] for s in self._tokens for stop in range(len(s))}
        self._apart = lru_cache(_CACHE_SIZE)(self._stay_apart)
        self._advance = lru_cache(_CACHE_SIZE)(self._tokens_ending)

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words must be distinct and non-empty."""
        trie = Trie.of(words, self._mark_ends)
        is_compatible = self._apart
        advance = self._advance
        height = int(trie.depths.max(initial=0)) + 1
        # State per depth: the last token, its start, and the longest suffix that may start a token.
        last_tokens = [0] * height
        token_starts = [0] * height
        suffixes = [""] * height
        reversed_ids = array("i")
        offsets = array("q", [0])
        for depth, symbol, is_word in zip(
            trie.depths.tolist(), trie.symbols, trie.ends.tolist()
        ):
            suffixes[depth], candidates = advance(suffixes[depth - 1] + symbol)
            for token, length in candidates:
                if length == depth or is_compatible(last_tokens[depth - length], token):
                    break
            last_tokens[depth], token_starts[depth] = token, depth - length
            if is_word:
                while depth:
                    reversed_ids.append(last_tokens[depth])
                    depth = token_starts[depth]
                offsets.append(len(reversed_ids))
        # Reversing the buffer restores token order within each word, but reverses the word order.
        tokens = np.array(reversed_ids)[::-1]
        starts = len(reversed_ids) - np.array(offsets)[::-1]
        return to_list_array(tokens, starts).take(len(words) - 1 - trie.ranks)

    def _tokens_ending(self, text: str) -> tuple[str, tuple[tuple[int, int], ...]]:
        """Match the suffixes of ``text`` against the vocabulary.

        Returns:
            The longest suffix that is a proper prefix of a token, and the id and length of each
            suffix that is a complete token, longest first.
        """
        suffixes = [text[start:] for start in range(len(text) + 1)]
        tokens = tuple(
            self._tokens[suffix] for suffix in suffixes if suffix in self._tokens
        )
        return next(suffix for suffix in suffixes if suffix in self._beginnings), tokens

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undoes their merges in reverse order, checking whether a merge across the token boundary
        would have been applied first.
        """
        rank_limit = math.inf
        while self._rank_of_pair.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._made_of.get(left, (-1, 0, 0))
            right_rank, right_prefix, _ = self._made_of.get(right, (-1, 0, 0))
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                # When the same merge applies at two positions, the leftmost takes priority.
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False
