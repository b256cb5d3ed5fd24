"""Score documents with a stupid-backoff n-gram model (Brants et al., 2007).

A word's score is count(n-gram) / count(context) for the longest known n-gram ending in that word,
multiplied by a penalty for each backoff step. An out-of-vocabulary word incurs one more penalty
and scores 1 / (total words in the model + 1). Words are split on whitespace, lowercased and
stripped of surrounding punctuation.

The model is a distributed table rather than an in-memory object, and scoring is a join:

1. Documents are partitioned into blocks, and each block is exploded into its distinct n-grams.
   Counts are pre-aggregated per block, so frequent n-grams do not become hot keys.
2. The n-grams are hash-partitioned into shards. Each shard sums them into a count table and joins
   it to the n-grams from each block.
3. The counts are shuffled back to their blocks, where scores are summed per document.

Blocks and shards have a fixed size, so their number grows with the corpus. The n-grams for each
(block, shard) pair are shuffled as one row of sorted, packed keys, at about five bytes per key.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    try_divide,
    xxhash64,
)

from growthflow.llm.batches import (
    MEGABYTE,
    Words,
    ngram_hashes,
    lengths_to_offsets,
    segment_positions,
    segment_ids,
    segment_sums,
)
from growthflow.llm.text import text_or_empty
from growthflow.llm.workers import configure_workers

BLOCK_BYTES = 6 * MEGABYTE

# An n-gram key is its shard id plus this many additional hash bits. A shard holds a few million
# n-grams, so about one lookup in a hundred million hits a hash collision.
_BITS_WITHIN_SHARD = 48
_OUTER_PUNCTUATION = r"^[^\pL\pM\pN]+|[^\pL\pM\pN]+$"


def score_leave_one_out(
    docs_df: DataFrame,
    order: int = 3,
    penalty: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each document using the n-gram counts of all other rows in ``docs_df``.

    Excluding a document's own n-grams prevents them from inflating its score. Duplicate rows and
    rows with a null or duplicate id are treated as separate documents.

    Returns:
        One row per input row with ``doc_id``, ``n_words``, ``n_backoffs`` (penalties applied),
        ``n_unknown`` (out-of-vocabulary words), ``log_score`` (sum of log10 word scores) and
        ``perplexity``. A document with no words has a score of 0 and a null perplexity.
    """
    blocks, layout = _assign_blocks(docs_df, order, block_bytes)

    def count_and_join(ngrams: pa.Table) -> pa.Table:
        keys, offsets = _unpack_all(ngrams["keys"])
        _, totals, inverse_indices = _sum_by_key(keys, _unpack_all(ngrams["counts"])[0])
        return _build_lookup_results(ngrams, totals[inverse_indices], offsets)

    # This is a self-join, so the aggregation and the lookup can share one shuffle.
    shards = _group_by_partition(
        _count_block_ngrams(blocks, layout), "shard", layout.shards
    )
    totals_df = shards.applyInArrow(count_and_join, _LOOKUP_RESULT_SCHEMA)
    return _sum_per_document(blocks, totals_df, layout, penalty, without_own=True)


def count_ngrams(
    corpus_df: DataFrame, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Build an n-gram count table, one row per shard, to store and pass to :func:`score`."""
    blocks, layout = _assign_blocks(corpus_df, order, block_bytes)

    def aggregate_shard(ngrams: pa.Table) -> pa.Table:
        keys, totals, _ = _sum_by_key(
            *(_unpack_all(ngrams[c])[0] for c in ("keys", "counts"))
        )
        packed = {"keys": [_pack(keys, ascending=True)], "counts": [_pack(totals)]}
        return pa.table({"shard": ngrams["shard"][:1], **packed})

    shards = _group_by_partition(
        _count_block_ngrams(blocks, layout), "shard", layout.shards
    )
    counts_df = shards.applyInArrow(
        aggregate_shard, "shard int, keys binary, counts binary"
    )
    return counts_df.withColumns(
        {"order": lit(order), "shard_bits": lit(layout.shard_bits)}
    )


def score(
    docs_df: DataFrame,
    counts_df: DataFrame,
    penalty: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score documents like :func:`score_leave_one_out`, but with a :func:`count_ngrams` table.

    An empty table is treated as a unigram model with an empty vocabulary.
    """
    layout = _ShardLayout(*(counts_df.select("order", "shard_bits").first() or (1, 0)))
    blocks, _ = _assign_blocks(docs_df, layout.order, block_bytes)
    # Salt the join key to bound group sizes when scoring a large corpus with a small model.
    num_salts = max(1, blocks.count >> layout.shard_bits)
    requests_df = (
        _count_block_ngrams(blocks, layout)
        .withColumn("part", col("block") % num_salts)
        .drop("counts")
    )
    salted_counts_df = counts_df.withColumn(
        "part", explode(sequence(lit(0), lit(num_salts - 1)))
    )

    def look_up_counts(ngrams: pa.Table, shard_counts: pa.Table) -> pa.Table:
        lookup_keys, offsets = _unpack_all(ngrams["keys"])
        model_columns = (
            _unpack_all(shard_counts[name])[0] for name in ("keys", "counts")
        )
        keys, totals = (np.append(values, np.uint64(0)) for values in model_columns)
        indices = np.searchsorted(keys[:-1], lookup_keys)
        return _build_lookup_results(
            ngrams, np.where(keys[indices] == lookup_keys, totals[indices], 0), offsets
        )

    cogrouped = requests_df.groupBy("shard", "part").cogroup(
        salted_counts_df.groupBy("shard", "part")
    )
    totals_df = cogrouped.applyInArrow(look_up_counts, _LOOKUP_RESULT_SCHEMA)
    return _sum_per_document(blocks, totals_df, layout, penalty, without_own=False)


@dataclass(frozen=True)
class _Blocks:
    """Documents with their ``block`` id, and the total number of blocks."""

    rows: DataFrame
    count: int


@dataclass(frozen=True)
class _ShardLayout:
    """Maps n-grams of up to ``order`` words to keys in ``2 ** shard_bits`` shards."""

    order: int
    shard_bits: int

    @property
    def shards(self) -> int:
        return 1 << self.shard_bits

    @property
    def key_bits(self) -> int:
        return min(64, self.shard_bits + _BITS_WITHIN_SHARD)

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> (self.key_bits - self.shard_bits)).astype(np.int32)

    def keys_of(self, words: Words) -> list[np.ndarray]:
        """Return the n-gram keys, in text order, for each n from 1 to ``order``."""
        positions = segment_positions(words.offsets)
        hashes_by_order = ngram_hashes(words.hashes(), words.offsets, self.order)
        # Key 0 is reserved for the empty n-gram, whose count is the total number of words.
        complete_hashes = (
            hashes[positions >= n] for n, hashes in enumerate(hashes_by_order)
        )
        return [
            np.maximum(hashes >> (64 - self.key_bits), 1) for hashes in complete_hashes
        ]


def _assign_blocks(
    docs_df: DataFrame, order: int, block_bytes: int
) -> tuple[_Blocks, _ShardLayout]:
    """Assign documents to blocks by content hash, so task retries are deterministic."""
    if order < 1:
        raise ValueError("The order of an n-gram model must be at least 1.")
    configure_workers(docs_df.sparkSession)
    total_bytes = (
        docs_df.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[0] or 0
    )
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs_df.sparkSession.sparkContext.defaultParallelism,
    )
    block_id = pmod(xxhash64("doc_id", "text"), lit(num_blocks)).cast("int")
    blocks_df = docs_df.select(
        block_id.alias("block"), "doc_id", text_or_empty().alias("text")
    )
    return _Blocks(blocks_df, num_blocks), _ShardLayout(
        order, (num_blocks - 1).bit_length()
    )


def _group_by_partition(
    df: DataFrame, partition_col: str, num_partitions: int
) -> GroupedData:
    """Group by a partition id below ``num_partitions``. Hashing the id would skew the tasks."""
    return df.repartitionById(num_partitions, partition_col).groupBy(partition_col)


def _tokenize_block(block: pa.Table) -> Words:
    words = Words.of(block["text"].combine_chunks())
    lowercased = pc.utf8_lower(words.vocabulary)
    return words.respelled(
        pc.replace_substring_regex(lowercased, _OUTER_PUNCTUATION, "")
    )


def _count_block_ngrams(blocks: _Blocks, layout: _ShardLayout) -> DataFrame:
    """Return each block's distinct n-grams and their counts, one row per block and shard."""

    def count_block(block: pa.Table) -> pa.Table:
        words = _tokenize_block(block)
        keys, counts = np.unique(
            np.concatenate(layout.keys_of(words)), return_counts=True
        )
        keys, counts = np.insert(keys, 0, 0), np.insert(counts, 0, len(words.codes))
        shard_ids = layout.shard_of(keys)
        split_points = np.flatnonzero(np.diff(shard_ids)) + 1
        return pa.table(
            {
                "shard": shard_ids[np.insert(split_points, 0, 0)],
                "block": pa.repeat(block["block"][0], len(split_points) + 1),
                "keys": [
                    _pack(part, ascending=True) for part in np.split(keys, split_points)
                ],
                "counts": [_pack(part) for part in np.split(counts, split_points)],
            }
        )

    schema = "shard int, block int, keys binary, counts binary"
    return _group_by_partition(blocks.rows, "block", blocks.count).applyInArrow(
        count_block, schema
    )


def _sum_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique keys, their summed counts, and each input key's index among them."""
    unique_keys, inverse_indices = np.unique(keys, return_inverse=True)
    return (
        unique_keys,
        np.bincount(inverse_indices, counts).astype(np.uint64),
        inverse_indices,
    )


_LOOKUP_RESULT_SCHEMA = "block int, shard int, totals binary"


def _build_lookup_results(
    requests: pa.Table, totals: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    """Pack the counts for each request row. Keys are omitted because the block recomputes them."""
    packed = [_pack(totals[start:stop]) for start, stop in zip(offsets, offsets[1:])]
    return requests.select(["block", "shard"]).append_column(
        "totals", pa.array(packed, pa.binary())
    )


def _sum_per_document(
    blocks: _Blocks,
    totals_df: DataFrame,
    layout: _ShardLayout,
    penalty: float,
    without_own: bool,
) -> DataFrame:
    def sum_scores(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        words = _tokenize_block(block)
        totals = _unpack_all(lookup_results.sort_by("shard")["totals"])[0].astype(
            np.int64
        )
        positions = segment_positions(words.offsets)
        doc_indices = segment_ids(words.offsets)
        keys_by_order = layout.keys_of(words)
        split_points = lengths_to_offsets([len(keys) for keys in keys_by_order])[1:-1]
        indices_by_order = np.split(
            np.unique(np.concatenate(keys_by_order), return_inverse=True)[1] + 1,
            split_points,
        )

        context_counts = totals[0] - without_own * np.diff(words.offsets)[doc_indices]
        ratios = 1 / (context_counts + 1)
        matched_order = np.zeros(len(doc_indices), np.int64)
        for n, key_indices in enumerate(indices_by_order, 1):
            is_complete = positions >= n - 1
            counts = np.zeros(len(doc_indices), np.int64)
            counts[is_complete] = totals[key_indices]
            if without_own:
                doc_ngram_keys = doc_indices[is_complete] * len(totals) + key_indices
                _, inverse_indices, in_doc_counts = np.unique(
                    doc_ngram_keys, return_inverse=True, return_counts=True
                )
                counts[is_complete] -= in_doc_counts[inverse_indices]
            is_known = (counts > 0) & (context_counts > 0)
            ratios[is_known], matched_order[is_known] = (
                counts[is_known] / context_counts[is_known],
                n,
            )
            context_counts = np.roll(counts, 1)

        backoffs = segment_sums(
            np.minimum(positions + 1, layout.order) - matched_order, words.offsets
        )
        log_scores = segment_sums(np.log10(ratios), words.offsets)
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_words": np.diff(words.offsets),
                "n_backoffs": backoffs,
                "n_unknown": segment_sums(
                    (matched_order == 0).astype(np.int64), words.offsets
                ),
                "log_score": log_scores + backoffs * math.log10(penalty),
            }
        )

    id_type = blocks.rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words long, n_backoffs long, n_unknown long, log_score double"
    grouped_docs, grouped_totals = (
        _group_by_partition(df, "block", blocks.count)
        for df in (blocks.rows, totals_df)
    )
    perplexity = F.pow(lit(10.0), -try_divide("log_score", "n_words"))
    scores_df = grouped_docs.cogroup(grouped_totals).applyInArrow(sum_scores, schema)
    return scores_df.withColumn("perplexity", perplexity)


def _pack(values: np.ndarray, ascending: bool = False) -> bytes:
    """Byte-shuffle and compress integers, delta-encoding them first if ``ascending``."""
    values = values.astype("<u8")
    if ascending:
        values = np.diff(values, prepend=np.uint64(0))
    byte_planes = values.view(np.uint8).reshape(-1, 8).T.tobytes()
    header = bytes([ascending]) + len(values).to_bytes(4, "little")
    return header + pa.compress(byte_planes, "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    ascending = packed[0]
    size = int.from_bytes(packed[1:5], "little")
    byte_planes = np.frombuffer(pa.decompress(packed[5:], 8 * size, "zstd"), np.uint8)
    values = np.ascontiguousarray(byte_planes.reshape(8, size).T).view("<u8").ravel()
    return np.cumsum(values) if ascending else values


def _unpack_all(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column into a flat integer array and its row offsets."""
    parts = [_unpack(packed) for packed in column.to_pylist()]
    return np.concatenate([np.empty(0, np.uint64), *parts]), lengths_to_offsets(
        [len(p) for p in parts]
    )
