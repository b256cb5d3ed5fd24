"""Byte-pair encoding (BPE) and decoding that exactly matches the tokenizers library.

Encoding requires no shuffle. Each task splits its texts into chunks at whitespace, deduplicates
the chunks, then splits them into distinct words. The words are batch-encoded on a trie (see
``bpe_trie``), and the token ids are mapped back to every occurrence. The tokenizers library is
used only for the Unicode normalization and pre-tokenization rules defined in the tokenizer file.
"""

import json
import re
from functools import cached_property
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, size

from growthflow.llm.batches import (
    MEGABYTE,
    BoundedCache,
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
    python_values,
    split_batch,
)
from growthflow.llm.bpe_trie import Merges
from growthflow.llm.workers import arrow_batch_udf, map_texts

_CHUNKS_PER_TRIE = 20_000
_TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_MARKERS = (0x80, 0x81, 0x9A, 0xC2)
# Bytes that map to the same code point in token strings; the rest map to U+0100 onward.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_BYTE_OF_CHARACTER = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate((byte for byte in range(0x100) if byte not in _PRINTABLE), 0x100)
)
# The two common pre-tokenizer configurations: one preserves whitespace, the other drops it.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False}
_WORD_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_SUPPORTED_PRE_TOKENIZERS = (
    [_BYTE_LEVEL | {"use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": _WORD_PATTERN,
            "behavior": "Removed",
            "invert": True,
        },
        _BYTE_LEVEL | {"use_regex": False},
    ],
)


class Tokenizer:
    """Column expressions for a byte-level BPE tokenizer with an optional end-of-word suffix.

    Special tokens in the input are encoded to their ids, but none are inserted. Truncation and
    padding settings are ignored. The vocabulary is broadcast, as it does not grow with the data.

    Args:
        spark: The active Spark session.
        path: Path to a ``tokenizer.json`` file. Only the driver needs access to it.

    Raises:
        ValueError: If the tokenizer configuration is unsupported and would encode incorrectly.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        description = json.loads(Path(path).read_text(encoding="utf-8"))
        self._codec = spark.sparkContext.broadcast(Codec(description))

    def encode(self, text: Column | str = "text") -> Column:
        """Encode text as ``array<int>`` token ids. Null or empty text yields an empty array."""
        codec = self._codec
        return map_texts(lambda texts: codec.value.encode(texts), text, "array<int>")

    def decode(self, ids: Column | str = "ids") -> Column:
        """Decode token ids to text, keeping special tokens and skipping null or unknown ids."""
        codec = self._codec

        @arrow_batch_udf("string")
        def decode(id_lists: pa.Array) -> pa.Array:
            batches = [
                id_lists[start : start + 1000]
                for start in range(0, len(id_lists), 1000)
            ]
            return pa.concat_arrays([codec.value.decode(batch) for batch in batches])

        return decode(coalesce(ids, array()))

    def round_trip(self, text: Column | str = "text") -> Column:
        """Encode and decode text in the same worker to expose any information loss.

        Returns a struct of ``packed_ids`` (little-endian 32-bit integers, the format that training
        jobs read) and the ``decoded`` text.
        """
        codec = self._codec

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec.value.encode(texts)
            values, offsets = flatten_list_array(ids)
            packed = [
                part.tobytes() for part in np.split(values.astype("<u4"), offsets[1:-1])
            ]
            fields = [pa.array(packed), codec.value.decode(ids)]
            return pa.StructArray.from_arrays(fields, ["packed_ids", "decoded"])

        return map_texts(
            encode_and_decode, text, "struct<packed_ids: binary, decoded: string>"
        )

    def tokenize(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``ids`` and ``n_tokens`` for every row, including duplicates."""
        encoded_df = docs.select("doc_id", self.encode().alias("ids"))
        return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


class Codec:
    """Encodes and decodes Arrow batches. Lookup tables are built lazily in each worker."""

    def __init__(self, description: dict[str, Any]) -> None:
        _check_supported(description)
        self._description = description
        self._special = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        chunks, offsets = _split_before_whitespace(texts)
        distinct = chunks.dictionary_encode()
        return _concatenate(
            self._chunk_ids(distinct.dictionary).take(distinct.indices), offsets
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode ids by concatenating token bytes, or space-joining tokens if no decoder is set."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        pieces = self._pieces.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._pieces)))
        )
        null_indices = np.flatnonzero(python_values(pieces.is_null()))
        offsets = lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
        valid = to_list_array(
            pieces.drop_null(), offsets - np.searchsorted(null_indices, offsets)
        )
        if self._description["decoder"] is None:
            return pc.binary_join(valid, " ")
        joined = python_values(pc.binary_join(valid, b""))
        return pa.array(
            [data.decode("utf-8", "replace") for data in joined], pa.string()
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Normalize, pre-tokenize and encode each chunk.

        Special tokens are marked with a leading space, which never occurs in a byte-level word.
        """
        normalizer = self._rules.normalizer
        split = self._rules.pre_tokenizer.pre_tokenize_str
        normalize = normalizer.normalize_str if normalizer is not None else str
        words = [f" {token}" for token in self._special]
        offsets = []
        for chunk in python_values(chunks):
            offsets.append(len(words))
            for part in self._special_pattern.split(chunk):
                if part in self._special:
                    words.append(f" {part}")
                elif part:
                    words += [word for word, _ in split(normalize(part))]
        distinct = pa.array(words, pa.string()).dictionary_encode()
        special_ids = pa.array(
            [[token_id] for token_id in self._special.values()], _TOKEN_IDS_TYPE
        )
        regular_ids = self._merges.encode(distinct.dictionary[len(special_ids) :])
        ids = pa.concat_arrays([special_ids, regular_ids]).take(distinct.indices)
        return _concatenate(ids, np.array([*offsets, len(words)]))

    @cached_property
    def _chunk_ids(self) -> BoundedCache:
        def encode_uncached(chunks: pa.Array) -> pa.ListArray:
            # Sort so that words with a common prefix are usually batched into the same trie.
            order = pc.sort_indices(pc.ascii_lower(pc.ascii_ltrim_whitespace(chunks)))
            batches = split_batch(chunks.take(order), MEGABYTE, _CHUNKS_PER_TRIE)
            ids = pa.concat_arrays(
                [pa.array([], _TOKEN_IDS_TYPE), *map(self._encode_chunks, batches)]
            )
            return ids.take(pc.sort_indices(order))

        return BoundedCache(encode_uncached)

    @cached_property
    def _rules(self) -> tokenizers.Tokenizer:
        without_tokens = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        return tokenizers.Tokenizer.from_str(
            json.dumps(self._description | without_tokens)
        )

    @cached_property
    def _special_pattern(self) -> re.Pattern[str]:
        longest_first = sorted(self._special, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    @cached_property
    def _merges(self) -> Merges:
        model = self._description["model"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        return Merges(model["vocab"], pairs, model.get("end_of_word_suffix") or "")

    @cached_property
    def _pieces(self) -> pa.Array:
        vocab = self._description["model"]["vocab"] | self._special
        to_piece = str if self._description["decoder"] is None else _token_to_bytes
        pieces = {token_id: to_piece(token) for token, token_id in vocab.items()}
        return pa.array([pieces.get(token_id) for token_id in range(max(pieces) + 1)])


def _token_to_bytes(name: str) -> bytes:
    byte_values = [_BYTE_OF_CHARACTER.get(ord(character)) for character in name]
    return name.encode() if None in byte_values else bytes(byte_values)


def _split_before_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each whitespace run and return the chunks and per-text chunk offsets."""
    texts = pa.concat_arrays([texts.cast(pa.string())])
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    data = np.frombuffer(texts.buffers()[2], np.uint8, text_offsets[-1])
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    starts = np.flatnonzero(is_space[2:] & ~is_space[1:-1])
    after_unicode_space = (data[starts + 1] >= 0x80) & np.isin(
        data[starts], _UNICODE_SPACE_MARKERS
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[starts[~after_unicode_space] + 2] = is_boundary[text_offsets] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), texts.buffers()[2]
    )
    return chunks, np.searchsorted(bounds, text_offsets)


def _concatenate(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists within each segment delimited by ``offsets``."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])


def _check_supported(description: dict[str, Any]) -> None:
    """Raise ``ValueError`` if the tokenizer configuration is unsupported.

    Chunks are encoded independently, so no rule may insert text or span a chunk boundary.
    """

    def flatten_steps(
        rule: dict[str, Any] | None, children_key: str
    ) -> list[dict[str, Any]]:
        if rule and children_key in rule:
            return [
                step
                for child in rule[children_key]
                for step in flatten_steps(child, children_key)
            ]
        return [rule] if rule else []

    model = description["model"]
    normalizers = flatten_steps(description["normalizer"], "normalizers")
    pre_tokenizers = [
        {name: value for name, value in step.items() if name != "trim_offsets"}
        for step in flatten_steps(description["pre_tokenizer"], "pretokenizers")
    ]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_token_flags = ("single_word", "lstrip", "rstrip", "normalized")
    checks = {
        "model": model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and all(chr(code_point) in model["vocab"] for code_point in _BYTE_OF_CHARACTER),
        "normalizer": all(
            step["type"] in ("NFC", "NFD", "Lowercase")
            or (step.get("pattern"), step.get("content")) == ({"Regex": r"\s+"}, " ")
            for step in normalizers
        ),
        "pre-tokenizer": pre_tokenizers in _SUPPORTED_PRE_TOKENIZERS,
        "added tokens": not any(
            any(map(token.get, unsupported_token_flags))
            or re.search(r"\s", token["content"])
            for token in description["added_tokens"]
        ),
        "decoder": (description["decoder"] or {"type": "ByteLevel"})["type"]
        == "ByteLevel",
    }
    if failed := [
        component for component, is_supported in checks.items() if not is_supported
    ]:
        raise ValueError(
            f"This tokenizer is not supported because of its {', '.join(failed)}."
        )
