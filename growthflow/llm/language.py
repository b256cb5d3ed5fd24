"""Language identification using multinomial logistic regression on character n-grams.

Features are the hashed n-grams of each word after lowercasing, removing non-letters and padding
with spaces. Counts are weighted by IDF and divided by sqrt(sum(count * IDF ** 2)). This equals the
L2 norm when no n-gram repeats, and lets confidence grow with text length. It also makes a text's
scores additive over its words, so each distinct word is scored only once.

Weights are trained with FTRL-Proximal (McMahan et al., 2013), whose L1 and L2 regularization leaves
most of them exactly zero. The partitions of the sample are trained in parallel, and their states
are averaged after each epoch. Probabilities are calibrated by temperature scaling on held-out
documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    collect_set,
    lit,
    pmod,
    posexplode,
    size,
    split,
    xxhash64,
)

from growthflow.llm.batches import (
    MEGABYTE,
    Words,
    code_points,
    flatten_list_array,
    to_list_array,
    matrix_to_list_array,
    mix64,
    ngram_hashes,
    lengths_to_offsets,
    segment_positions,
    segment_ids,
    segment_sums,
    split_batch,
)
from growthflow.llm.term_counts import TermCounts, inverse_document_frequency
from growthflow.llm.text import let
from growthflow.llm.training import Model, held, sample_examples, sum_over
from growthflow.llm.workers import CHUNK_BYTES, arrow_batch_udf, map_texts

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_ALPHABET_SIZE = 1 << 16
_WORD_BYTES = 1 << 17
_MAX_WEIGHTS = 1 << 25
# Excerpt lengths in words. Full documents alone are too easy to provide much training signal.
_EXCERPT_WORDS = (1, 2, 4, 8, 32)
_TEMPERATURES = np.geomspace(0.1, 10, 93)


@dataclass(frozen=True)
class Ftrl:
    """Hyperparameters and update rules for the FTRL-Proximal optimizer.

    The optimizer state consists of two matrices of shape (terms, languages): the adjusted gradient
    sums and the sums of squared gradients.
    """

    rate: float = 2.0
    smoothing: float = 0.5
    l1: float = 0.05
    l2: float = 0.01
    passes: int = 4
    batch_rows: int = 32

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the weights, which are zero where the gradient sum is within the L1 threshold."""
        grad_sums, sq_grad_sums = state
        thresholded = grad_sums - np.clip(grad_sums, -self.l1, self.l1)
        return -thresholded / (
            (self.smoothing + np.sqrt(sq_grad_sums)) / self.rate + self.l2
        )

    def step(
        self, state: np.ndarray, features: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the updated optimizer state after one mini-batch."""
        (grad_sums, sq_grad_sums), weights = state, self.weights(state)
        errors = _softmax(features @ weights)
        errors[np.arange(len(labels)), labels] -= 1
        gradient = features.T @ errors
        new_sq_grad_sums = sq_grad_sums + gradient**2
        sigma = (np.sqrt(new_sq_grad_sums) - np.sqrt(sq_grad_sums)) / self.rate
        return np.stack([grad_sums + gradient - sigma * weights, new_sq_grad_sums])


@dataclass(frozen=True, eq=False)
class LanguageIdentifier(Model):
    """A trained language identification model.

    Attributes:
        languages: The sorted language labels.
        alphabet: Mask of the characters known from training, indexed by code point modulo 65,536.
        idf: The inverse document frequency of each term.
        weights: The weight of each term for each language.
        temperature: The calibration temperature by which the logits are divided.
    """

    languages: np.ndarray
    alphabet: np.ndarray
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of the most likely language ``lang_pred`` and its probability ``score``.

        The probability is scaled by the fraction of known letters, so text in an unseen script
        scores low. Ties go to the language that sorts first. Null text and text without letters
        return ``und`` with a score of 0, as does all text if the model has no languages.
        """
        return self._column(
            type(self)._predict, text, "struct<lang_pred: string, score: double>"
        )

    def keep(
        self, docs: DataFrame, min_score: float = 0.65, wanted: list[str] | None = None
    ) -> DataFrame:
        """Keep rows predicted as a ``wanted`` language (default: any) with at least ``min_score``."""
        prediction = self.predict()
        wanted = self.languages.tolist() if wanted is None else wanted
        return docs.filter(
            prediction["lang_pred"].isin(wanted) & (prediction["score"] >= min_score)
        )

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        words = _extract_normalized_words(texts)
        chunk_sums = map(self._sums_of, split_batch(words.vocabulary, _WORD_BYTES))
        word_sums = np.hstack([np.empty((len(self._tables) + 2, 0)), *chunk_sums])
        n_letters, n_known, sq_norm, *logits = (
            segment_sums(s[words.codes], words.offsets) for s in word_sums
        )

        known_ratio = n_known / np.maximum(n_letters, 1)
        scale = np.sqrt(np.maximum(sq_norm, 1)) * self.temperature
        probs = (
            _softmax((np.array(logits) / scale).T)
            if logits
            else np.zeros((len(texts), 1))
        )
        top_lang = pa.array([*self.languages.tolist(), UNDETERMINED]).take(
            probs.argmax(axis=1)
        )
        has_letter = pc.match_substring_regex(texts, r"\pL")
        language = pc.if_else(has_letter, top_lang, UNDETERMINED)
        score = pc.if_else(has_letter, probs.max(axis=1) * known_ratio, 0.0)
        return pa.StructArray.from_arrays([language, score], ["lang_pred", "score"])

    def _sums_of(self, words: pa.Array) -> np.ndarray:
        """Return one column per word: letter count, known letter count and a sum for each table."""
        (chars, char_offsets), (terms, term_offsets) = code_points(
            words
        ), _hash_char_ngrams(words, len(self.idf))
        n_known = segment_sums(
            self.alphabet[chars % _ALPHABET_SIZE].astype(np.float64), char_offsets
        )
        sums = [segment_sums(table[terms], term_offsets) for table in self._tables]
        return np.array([np.diff(char_offsets), n_known, *sums])

    @cached_property
    def _tables(self) -> np.ndarray:
        """Per-term contributions to the squared norm (first row) and to each language's logit."""
        return np.vstack([self.idf, self.weights.T]) * self.idf


def train_language_identifier(
    docs: DataFrame,
    max_examples: int = 12_000,
    buckets: int = 1 << 17,
    optimizer: Ftrl = Ftrl(),
) -> LanguageIdentifier:
    """Train a model to predict ``lang``, ignoring rows with a null ``lang`` or ``doc_id``.

    Args:
        docs: Documents labelled with a ``lang`` column.
        max_examples: The maximum number of documents to use, sampled evenly across languages. A
            fifth of them are held out for temperature scaling.
        buckets: The number of hashed features.
        optimizer: The FTRL optimizer and its hyperparameters.
    """
    labels = docs.select("doc_id", col("lang").alias("label"))
    sample = sample_examples(docs, labels, max_examples)
    languages = np.array(sorted(sample.agg(collect_set("label")).first()[0]), str)
    if len(languages) * buckets > _MAX_WEIGHTS:
        raise ValueError(
            f"{len(languages)} languages need fewer than {buckets} buckets."
        )
    state = np.zeros((2, buckets, len(languages)), np.float32)
    if not len(languages):
        return LanguageIdentifier(
            languages, np.zeros(_ALPHABET_SIZE), np.ones(buckets), state[0], 1.0
        )

    with held(_featurize(sample, languages, buckets)) as examples:
        idf = inverse_document_frequency(examples.filter("whole"), buckets)
        for _ in range(optimizer.passes):
            state = state + _compute_mean_update(
                examples.filter(~col("held_out")), idf, state, optimizer
            )
        weights = optimizer.weights(state)
        temperature = _fit_temperature(examples.filter("held_out"), idf, weights)
    return LanguageIdentifier(
        languages, _build_alphabet(sample), idf, weights, temperature
    )


def _extract_normalized_words(texts: pa.Array) -> Words:
    words = Words.of(texts)
    lowercased = pc.utf8_lower(words.vocabulary)
    return words.respelled(pc.replace_substring_regex(lowercased, r"[^\pL\pM]+", ""))


def _hash_char_ngrams(words: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened n-gram hashes and per-word offsets, excluding space unigrams."""
    chars, offsets = code_points(pc.binary_join_element_wise(" ", words, " ", ""))
    terms = np.empty((len(chars), _MAX_NGRAM_LENGTH), np.int32)
    char_hashes = mix64(chars.astype(np.uint64))
    for n, hashes in enumerate(ngram_hashes(char_hashes, offsets, _MAX_NGRAM_LENGTH)):
        terms[:, n] = (hashes >> 32) * buckets >> 32
    is_valid = segment_positions(offsets)[:, None] >= np.arange(_MAX_NGRAM_LENGTH)
    is_valid[:, 0] = chars != ord(" ")
    return terms[is_valid], lengths_to_offsets(is_valid.sum(axis=1))[offsets]


def _build_alphabet(sample: DataFrame) -> np.ndarray:
    """Return a mask of the characters that make up over one millionth of the sample's letters."""

    def count_chars(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(_ALPHABET_SIZE)
        for words in map(
            _extract_normalized_words, split_batch(batch["text"], CHUNK_BYTES)
        ):
            chars, offsets = code_points(words.vocabulary)
            word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            counts += np.bincount(
                chars % _ALPHABET_SIZE,
                word_counts[segment_ids(offsets)],
                _ALPHABET_SIZE,
            )
        return counts

    char_counts = sum_over(sample.select("text"), count_chars)
    return char_counts > char_counts.sum() / 1e6


def _featurize(sample: DataFrame, languages: np.ndarray, buckets: int) -> DataFrame:
    """Compute the packed ``terms`` and ``class`` for each ``whole`` text and its excerpts."""

    def count_terms(texts: pa.Array) -> pa.Array:
        words = _extract_normalized_words(texts)
        word_terms = to_list_array(*_hash_char_ngrams(words.vocabulary, buckets))
        text_terms = map(word_terms.take, np.split(words.codes, words.offsets[1:-1]))
        return pa.array(
            [TermCounts.pack(terms.flatten().to_numpy()) for terms in text_terms]
        )

    def build_passages(words: Column) -> Column:
        starts = {
            n: pmod(F.hash("key", lit(n)), size(words)) + 1 for n in _EXCERPT_WORDS
        }
        excerpts = [
            array_join(F.slice(words, start, n), " ") for n, start in starts.items()
        ]
        return array(col("text"), *excerpts)

    passages = posexplode(let(split("text", r"\s+"), build_passages)).alias(
        "number", "piece"
    )
    return sample.select("*", passages).select(
        xxhash64("key", "number", "label").alias("turn"),
        (col("number") == 0).alias("whole"),
        (pmod("key", lit(5)) == 0).alias("held_out"),
        (array_position(lit(languages.tolist()), col("label")) - 1).alias("class"),
        map_texts(count_terms, "piece", "binary", MEGABYTE).alias("terms"),
    )


def _compute_tfidf(packed: pa.Array, idf: np.ndarray) -> tuple[TermCounts, np.ndarray]:
    """Unpack term counts into a sparse matrix and return it with each entry's normalized TF-IDF."""
    tf = TermCounts.unpack(packed)
    tfidf = tf.counts * idf[tf.terms]
    norms = np.sqrt(segment_sums(tfidf * idf[tf.terms], tf.offsets))
    return tf, tfidf / norms[segment_ids(tf.offsets)]


def _compute_mean_update(
    examples: DataFrame, idf: np.ndarray, state: np.ndarray, optimizer: Ftrl
) -> np.ndarray:
    """Train each partition for one epoch from ``state`` and return the mean state update.

    Each partition sends the driver updates only for the terms it contains.
    """
    broadcast = examples.sparkSession.sparkContext.broadcast((idf, state))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (partition := list(batches)):
            return
        local_idf, initial_state = broadcast.value
        local_state = initial_state.copy()
        seen = np.zeros(len(local_idf), bool)
        for batch in (
            pa.Table.from_batches(partition)
            .sort_by("turn")
            .to_batches(optimizer.batch_rows)
        ):
            tf, tfidf = _compute_tfidf(batch["terms"], local_idf)
            terms, col_indices = np.unique(tf.terms, return_inverse=True)
            features = np.zeros((batch.num_rows, len(terms)), np.float32)
            features[segment_ids(tf.offsets), col_indices] = tfidf
            local_state[:, terms] = optimizer.step(
                local_state[:, terms], features, batch["class"].to_numpy()
            )
            seen[terms] = True
        delta = (local_state - initial_state)[:, seen]
        yield pa.record_batch({"seen": [seen.tobytes()], "change": [delta.tobytes()]})

    updates = examples.mapInArrow(
        train_partition, "seen binary, change binary"
    ).collect()
    broadcast.unpersist()
    total = np.zeros_like(state)
    for seen, delta in updates:
        delta = np.frombuffer(delta, np.float32).reshape(2, -1, state.shape[2])
        total[:, np.frombuffer(seen, bool)] += delta
    return total / max(len(updates), 1)


def _fit_temperature(
    held_out: DataFrame, idf: np.ndarray, weights: np.ndarray
) -> float:
    """Return the temperature that maximizes held-out likelihood, or 1 if there are no examples."""

    @arrow_batch_udf("array<double>")
    def compute_logits(packed: pa.Array) -> pa.Array:
        tf, tfidf = _compute_tfidf(packed, idf)
        class_logits = [
            segment_sums(tfidf * coefs[tf.terms], tf.offsets) for coefs in weights.T
        ]
        return matrix_to_list_array(np.column_stack(class_logits))

    table = held_out.select("class", compute_logits("terms").alias("logits")).toArrow()
    if not table.num_rows:
        return 1.0
    logits = flatten_list_array(table["logits"].combine_chunks())[0].reshape(
        table.num_rows, -1
    )
    label_idx = np.arange(table.num_rows), table["class"].to_numpy()
    return max(
        _TEMPERATURES,
        key=lambda t: np.log(_softmax(logits / t)[label_idx] + 1e-6).sum(),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
