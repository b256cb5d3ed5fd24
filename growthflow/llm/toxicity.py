"""Toxicity detection using a support vector machine (SVM) with a subsequence string kernel.

The kernel of two sentences is the sum of the kernels (see ``string_kernel``) of all their word
pairs. Words are lowercased and stripped of non-letters, and spelled-out letters are merged, so
``i.d.i.o.t`` and ``i d i o t`` normalize to plain words. The kernel tolerates inserted letters,
and the training data is augmented with random insertions so that the margin is robust to them.

The Nyström method approximates the kernel by projecting onto a few landmark words: those that
indicate toxic sentences, and the clean words most similar to them. The SVM is linear in that space
and is trained with Newton steps aggregated on the executors. A sentence's margin is then a sum over
words, so each distinct word is compared with the landmarks once. Logistic calibration maps a
document's highest sentence margins, regardless of position, to its probability of being toxic.

To let subsequences span a space, each pair of adjacent words is also scored concatenated. A pair
counts as one word if the result is toxic by itself and outscores the separate words, as with
``stu pid``. An upper bound (see ``word_scores``) prunes pairs that cannot be toxic.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    char,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    length,
    lit,
    log,
    log1p,
    overlay,
    pmod,
    split,
    transform,
    when,
    xxhash64,
)

from growthflow.llm.batches import (
    MEGABYTE,
    BoundedCache,
    Words,
    matrix_to_binary_array,
    to_list_array,
    segment_positions,
    python_values,
    segment_ids,
    segment_sums,
)
from growthflow.llm.linear import fit_logistic, fit_svm, sigmoid
from growthflow.llm.string_kernel import SubsequenceKernel
from growthflow.llm.training import (
    Model,
    as_matrix,
    held,
    repartition_into_shards,
    compute_label_weights,
    sample_examples,
)
from growthflow.llm.word_scores import WordScorer, unpack_profiles
from growthflow.llm.workers import CHUNK_BYTES, arrow_batch_udf, map_texts
from growthflow.operators.columns import with_column_no_pushdown
from growthflow.scratch import materialize, materialize_with_metrics

# Longer sentences are split into chunks, so that clean words cannot outweigh an insult.
_SENTENCE_WORDS = 16
_SPELLED_OUT_LETTERS = 4
# Number of augmented variants per toxic training sentence. Clean sentences get one.
_OBFUSCATED_VARIANTS = 3
_MAX_CUES = 2000
_MAX_LANDMARK_LENGTH = 64
_MAX_MARGIN = 4


@dataclass(frozen=True, eq=False)
class ToxicityModel(Model):
    """A sentence-level SVM and the calibration curve that maps its margins to a document score.

    Attributes:
        landmarks: The words onto which the kernel is projected.
        coefficients: The weight of each landmark's kernel value in the margin.
        bias: The margin of a sentence with no similarity to any landmark.
        curve: The logistic regression weights for the intercept, the document's top two margins,
            and the logarithms of its total positive margin and its sentence count.
    """

    landmarks: np.ndarray
    coefficients: np.ndarray
    bias: float
    curve: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic, or 0 if it is null or has no letters."""
        return self._column(type(self)._score, text, "double")

    def toxic_sentences(self, text: Column | str = "text") -> Column:
        """Return the normalized sentences of a text that have a positive margin."""
        return self._column(type(self)._toxic_sentences, text, "array<string>")

    def _score(self, texts: pa.Array) -> pa.Array:
        stats = self._evidence(texts)
        return pa.array(
            sigmoid(_build_calibration_features(stats) @ self.curve)
            * (stats[:, -1] > 0)
        )

    def _toxic_sentences(self, texts: pa.Array) -> pa.Array:
        words, offsets = _split_sentences(texts)
        toxic = np.flatnonzero(self._margins(words, offsets) > 0)
        return to_list_array(
            _detokenize(words).take(toxic), np.searchsorted(toxic, offsets)
        )

    def _evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's top two margins, total positive margin and sentence count."""
        words, offsets = _split_sentences(texts)
        margins = self._margins(words, offsets)
        text_ids = segment_ids(offsets)
        sorted_margins = margins[np.lexsort((-margins, text_ids))]
        rank = segment_positions(offsets)
        top_margins = np.full((len(texts), 2), -1.0)
        top_margins[text_ids[rank < 2], rank[rank < 2]] = sorted_margins[rank < 2]
        totals = segment_sums(np.maximum(margins, 0), offsets), np.diff(offsets)
        return np.column_stack([top_margins, *totals])

    def _margins(self, words: Words, text_offsets: np.ndarray) -> np.ndarray:
        if not len(self.landmarks):
            return np.full(len(words.offsets) - 1, self.bias)
        profiles = unpack_profiles(self._profiles(words.vocabulary))
        scores = profiles["score"].take(words.codes)
        joined_scores = self._joined_scores(words, profiles, text_offsets)
        next_scores = np.roll(scores, -1)
        separate_scores = np.maximum.reduce([scores, next_scores, scores + next_scores])
        candidates = np.flatnonzero(
            (joined_scores > separate_scores) & (self.bias + joined_scores > 0)
        )
        is_merged = np.zeros(len(scores), bool)
        for start in candidates[np.argsort(-joined_scores[candidates], kind="stable")]:
            pair = slice(start, start + 2)
            if not is_merged[pair].any():
                scores[pair], is_merged[pair] = (joined_scores[start], 0), True
        return self.bias + segment_sums(scores, words.offsets)

    def _joined_scores(
        self, words: Words, profiles: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Score each word concatenated with the next word in the same text.

        The score is ``-inf`` for the last word of a text and for pairs that cannot be toxic.
        """
        starts = np.flatnonzero(np.diff(segment_ids(words.offsets[text_offsets])) == 0)
        vocab_size = len(words.vocabulary)
        pair_codes = (
            words.codes[starts].astype(np.int64) * vocab_size + words.codes[starts + 1]
        )
        pairs = pa.array(pair_codes).dictionary_encode()
        word_codes = np.array(np.divmod(pairs.dictionary.to_numpy(), vocab_size))
        is_candidate = (
            self.bias + self._scorer.bounds(words.vocabulary, profiles, word_codes) > 0
        )
        joined_words = pc.binary_join_element_wise(
            *map(words.vocabulary.take, word_codes[:, is_candidate]), ""
        )
        encoded = joined_words.dictionary_encode()
        pair_scores = np.full(len(is_candidate), -np.inf)
        pair_scores[is_candidate] = self._toxic_scores(encoded.dictionary).take(
            encoded.indices
        )
        joined_scores = np.full(len(words.codes), -np.inf)
        joined_scores[starts] = pair_scores[pairs.indices.to_numpy()]
        return joined_scores

    @cached_property
    def _scorer(self) -> WordScorer:
        return WordScorer(pa.array(self.landmarks.tolist()), self.coefficients)

    @cached_property
    def _profiles(self) -> BoundedCache:
        return BoundedCache(self._scorer.profiles, 64 * MEGABYTE)

    @cached_property
    def _toxic_scores(self) -> BoundedCache:
        return BoundedCache(partial(self._scorer.scores, above=-self.bias))


def train_on_sentences(
    sentences: DataFrame,
    max_sentences: int = 40_000,
    landmarks: int = 512,
    cost: float = 2.0,
) -> ToxicityModel:
    """Train the SVM. The resulting model scores a text above 0.5 if it has a toxic sentence.

    Args:
        sentences: ``text`` and ``label``, 1 for toxic and 0 for clean. Rows with other labels or
            no letters are ignored. Sentences are deduplicated, and conflicting labels resolve to
            clean. Without toxic examples, the model classifies nothing as toxic.
        max_sentences: Approximate maximum number of training sentences, of which at most a quarter
            are toxic. Landmarks are selected before sampling.
        landmarks: Maximum number of landmark words.
        cost: The weight of the squared hinge loss relative to the regularization term.
    """
    labelled = sentences.filter(col("label").isin(0, 1))
    normalized = with_column_no_pushdown(
        labelled, "text", array_join(_extract_sentences("text"), " ")
    )
    deduplicated = (
        normalized.filter(col("text") != "")
        .groupBy("text")
        .agg(F.min("label").alias("label"))
    )
    examples, counts = materialize_with_metrics(deduplicated, **_label_counts())
    landmark_words = (
        _choose_landmarks(_compute_word_evidence(examples, **counts), landmarks)
        if counts["toxic"]
        else []
    )
    default_curve = np.array([0.0, 3.0, 0.0, 0.0, 0.0])
    if not landmark_words:
        return ToxicityModel(
            np.array([], str), np.empty(0, np.float32), -1.0, default_curve
        )

    uniform_hash = pmod(xxhash64("text"), lit(2**52)) / 2**52
    toxic_rate = 0.25 / counts["toxic"]
    clean_rate = 0.75 / max(counts["clean"], 1)
    label_rate = when(col("label") == 1, toxic_rate).otherwise(clean_rate)
    sample = repartition_into_shards(
        examples.filter(uniform_hash < max_sentences * label_rate), F.hash("text")
    )
    variants = [
        _insert_random_letters("text", seed) for seed in range(_OBFUSCATED_VARIANTS)
    ]
    num_variants = when(col("label") == 1, _OBFUSCATED_VARIANTS).otherwise(1)
    augmented = explode(F.slice(array("text", *variants), 1, 1 + num_variants))
    coefficients, bias = _fit_nystrom_svm(
        sample.withColumn("text", augmented), pa.array(landmark_words), cost
    )
    return ToxicityModel(np.array(landmark_words), coefficients, bias, default_curve)


def train_on_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000, **options: float
) -> ToxicityModel:
    """Derive sentence labels from document labels, train on them, and calibrate on the documents.

    Args:
        docs: Input documents.
        labels: ``doc_id`` and ``label``, 1 for toxic and 0 for clean. Other rows are ignored.
        max_examples: Maximum number of training documents.
        options: Forwarded to :func:`train_on_sentences`.
    """
    sample = sample_examples(docs, labels.filter(col("label").isin(0, 1)), max_examples)
    model = train_on_sentences(label_sentences(sample), **options)
    if not len(model.landmarks):
        return model

    def pack_stats(worker_model: ToxicityModel, texts: pa.Array) -> pa.Array:
        return matrix_to_binary_array(worker_model._evidence(texts).astype(np.float32))

    packed_stats = model._column(pack_stats, "text", "binary").alias("evidence")
    table = sample.select("key", "label", packed_stats).toArrow().sort_by("key")
    targets = table["label"].to_numpy()
    label_weights = compute_label_weights(sample)
    weights = np.array([label_weights[target] for target in targets])
    stats = as_matrix(table["evidence"].combine_chunks()).astype(np.float64)
    return replace(
        model, curve=_fit_calibration_curve(stats, targets, weights / weights.mean())
    )


def label_sentences(examples: DataFrame) -> DataFrame:
    """Split documents with ``text`` and ``label`` into sentences with the same two columns.

    All sentences of a clean document are clean. Most of a toxic document is clean too, so only its
    sentences containing a cue are kept. A cue is a word more strongly associated with toxic
    documents than any word would be by chance. Without a cue, the top-scoring sentence is used.
    """
    split_docs, counts = materialize_with_metrics(
        examples.select("label", _extract_sentences("text").alias("sentences")),
        **_label_counts(),
    )
    normalized = split_docs.select("label", array_join("sentences", " ").alias("text"))
    evidence, metrics = materialize_with_metrics(
        _compute_word_evidence(normalized, **counts), words=F.count("*")
    )
    ranked_words = evidence.filter(col("evidence") > 0).orderBy(
        desc("evidence"), "word"
    )
    cues = dict(ranked_words.select("word", "evidence").limit(_MAX_CUES).collect())
    significance_threshold = math.log(metrics["words"] + 1)

    @arrow_batch_udf("array<string>")
    def select_toxic_udf(documents: pa.Array) -> pa.Array:
        def select_toxic(sentences: list[str]) -> list[str]:
            scores = [
                max(cues.get(word, 0) for word in s.split(" ")) for s in sentences
            ]
            threshold = min(significance_threshold, max(scores, default=0))
            return [
                s
                for s, score in zip(sentences, scores)
                if score >= threshold and score > 0
            ]

        return pa.array(map(select_toxic, documents.to_pylist()), pa.list_(pa.string()))

    # Materialize so that downstream tasks do not need a second Python worker for this UDF.
    selected = select_toxic_udf("sentences").alias("sentences")
    toxic = materialize(split_docs.filter(col("label") == 1).select("label", selected))
    labelled = split_docs.filter(col("label") == 0).union(toxic)
    return labelled.select(explode("sentences").alias("text"), "label")


def _split_sentences(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the normalized words of each sentence and the sentence offsets of each text."""
    raw = Words.of(texts)
    ends_sentence = python_values(
        pc.match_substring_regex(raw.vocabulary, r"\pL.*\pL\PL*[.!?]$")
    )
    boundaries = np.union1d(np.flatnonzero(ends_sentence[raw.codes]) + 1, raw.offsets)
    normalized = pc.replace_substring_regex(pc.utf8_lower(raw.vocabulary), r"\PL+", "")
    words = _join_spelled_out(
        Words(raw.vocabulary, raw.codes, boundaries).respelled(normalized)
    )
    text_offsets = words.offsets[np.searchsorted(boundaries, raw.offsets)]
    chunk_starts = np.flatnonzero(
        segment_positions(words.offsets) % _SENTENCE_WORDS == 0
    )
    sentences = Words(
        words.vocabulary, words.codes, np.append(chunk_starts, len(words.codes))
    )
    return sentences, np.searchsorted(chunk_starts, text_offsets)


def _join_spelled_out(words: Words) -> Words:
    is_single_letter = (pc.utf8_length(words.vocabulary).to_numpy() == 1)[words.codes]
    continues_run = np.append(is_single_letter, False) & np.insert(
        is_single_letter, 0, False
    )
    continues_run[words.offsets] = False
    runs = np.flatnonzero(np.diff(continues_run)).reshape(-1, 2) + [0, 1]
    codes, new_words = words.codes.copy(), [""]
    for start, stop in runs[runs[:, 1] - runs[:, 0] >= _SPELLED_OUT_LETTERS]:
        new_words.append("".join(words.vocabulary.take(codes[start:stop]).to_pylist()))
        codes[start:stop] = len(words.vocabulary)
        codes[start] += len(new_words) - 1
    vocabulary = pa.concat_arrays([words.vocabulary, pa.array(new_words)])
    return Words(vocabulary, codes, words.offsets).respelled(vocabulary)


def _detokenize(words: Words) -> pa.Array:
    return pc.binary_join(
        to_list_array(words.vocabulary.take(words.codes), words.offsets), " "
    )


def _extract_sentences(text: str) -> Column:
    def extract_batch(texts: pa.Array) -> pa.Array:
        words, offsets = _split_sentences(texts)
        return to_list_array(_detokenize(words), offsets)

    return map_texts(extract_batch, text, "array<string>")


def _insert_random_letters(text: str, seed: int) -> Column:
    """Insert one pseudorandom letter into each word of a sentence."""

    def obfuscate(word: Column) -> Column:
        position = pmod(F.hash(text, word, lit(seed)), length(word) + 1) + 1
        letter = char(ord("a") + pmod(F.hash(word, text, lit(seed)), lit(26)))
        return overlay(word, letter, position, 0)

    return array_join(transform(split(text, " "), obfuscate), " ")


def _label_counts() -> dict[str, Column]:
    return {"toxic": count_if(col("label") == 1), "clean": count_if(col("label") == 0)}


def _compute_word_evidence(examples: DataFrame, toxic: int, clean: int) -> DataFrame:
    """Return each ``word`` with its ``clean`` row count and its log-likelihood ratio for toxicity.

    The ratio, ``evidence``, is zero unless the word raises the odds of a toxic row over fivefold.
    """
    words = examples.select(
        "label", explode(array_distinct(split("text", " "))).alias("word")
    )
    count_exprs = [count.alias(name) for name, count in _label_counts().items()]
    eligible = words.filter(length("word").between(1, _MAX_LANDMARK_LENGTH))
    word_counts = eligible.groupBy("word").agg(*count_exprs)
    total = col("toxic") + col("clean")

    def llr_term(count: Column, label_total: int) -> Column:
        expected = total * (label_total + 1) / (toxic + clean + 2)
        return coalesce(count * log(count / expected), lit(0.0))

    is_predictive = col("toxic") * (clean + 1) > 5 * col("clean") * (toxic + 1)
    llr = llr_term(col("toxic"), toxic) + llr_term(col("clean"), clean)
    return word_counts.select(
        "word", "clean", when(is_predictive, llr).otherwise(0.0).alias("evidence")
    )


def _choose_landmarks(evidence: DataFrame, max_landmarks: int) -> list[str]:
    """Select the words with the highest evidence, then frequent clean words similar to them."""

    def top_words(words: DataFrame, score: Column, limit: int) -> list[str]:
        ranked = words.select("word", score.alias("merit")).orderBy(
            desc("merit"), "word"
        )
        return [row.word for row in ranked.limit(limit).collect()]

    words = materialize(evidence)
    cues = top_words(
        words.filter(col("evidence") > 0), col("evidence"), max_landmarks // 2
    )

    @arrow_batch_udf("double")
    def max_similarity(candidates: pa.Array) -> pa.Array:
        blocks = SubsequenceKernel(pa.array(cues)).blocks(candidates)
        return pa.array(
            np.concatenate([block.max(axis=1) for block in blocks]), pa.float64()
        )

    clean_words = words.filter(col("evidence") <= 0)
    return cues and cues + top_words(
        clean_words, max_similarity("word") * log1p("clean"), max_landmarks - len(cues)
    )


def _fit_nystrom_svm(
    sample: DataFrame, landmarks: pa.Array, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM on Nyström features and return the landmark coefficients and the bias."""
    kernel = SubsequenceKernel(landmarks)
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.matrix(landmarks).astype(np.float64)
    )
    whitening = (eigenvectors / np.sqrt(np.maximum(eigenvalues, 1e-3))).astype(
        np.float32
    )

    def nystrom_features(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        sums = segment_sums(kernel.matrix(words.vocabulary)[words.codes], words.offsets)
        with_bias = np.pad(sums @ whitening, ((0, 0), (0, 1)), constant_values=1)
        return matrix_to_binary_array(with_bias.astype(np.float16))

    features = map_texts(
        nystrom_features, "text", "binary", run_bytes=CHUNK_BYTES // 128
    )
    with held(sample.select("label", features.alias("features"))) as examples:
        weights = fit_svm(examples, len(landmarks) + 1, cost)
    return whitening @ weights[:-1], float(weights[-1])


def _fit_calibration_curve(
    stats: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit on each document alone and padded with a long clean one, so length can't mask toxicity."""
    sampling_weights = (labels == 0) * stats[:, -1] + 1e-9
    padding = np.random.default_rng(0).choice(
        stats, len(stats), p=sampling_weights / sampling_weights.sum()
    )
    top_margins = -np.sort(-np.hstack([stats[:, :2], padding[:, :2]]))[:, :2]
    padded_stats = np.hstack([top_margins, stats[:, 2:] + padding[:, 2:]])
    features = _build_calibration_features(np.vstack([stats, padded_stats]))
    return fit_logistic(features, np.tile(labels, 2), np.tile(weights, 2))


def _build_calibration_features(stats: np.ndarray) -> np.ndarray:
    top_margins = stats[:, :2].clip(-1, _MAX_MARGIN)
    log_totals = np.log1p(stats[:, 2:])
    return np.column_stack([np.ones(len(stats)), top_margins, log_totals])
