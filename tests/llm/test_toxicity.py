"""Tests for the string kernel against brute force, and for detecting plain and obfuscated insults."""

import math
from collections import Counter
from dataclasses import replace
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from growthflow.llm import queries
from growthflow.llm.linear import fit_svm
from growthflow.llm.string_kernel import (
    DECAY,
    MAX_SKIPPED,
    KERNEL_DEGREE,
    SubsequenceKernel,
)
from growthflow.llm.toxicity import (
    ToxicityModel,
    label_sentences,
    train_on_documents,
    train_on_sentences,
)
from growthflow.llm.word_scores import WordScorer, unpack_profiles
from tests.llm.corpus import read_column, make_docs, make_labels, edge_case_rows, prose
from tests.support.rows import make_df, collect_sorted_rows

# Mild insults inserted at random positions in the synthetic test texts.
INSULTS = ("nitwit", "buffoon", "blockhead", "scumbag", "imbecile")


def make_toxic_text(seed, word_count, insults):
    rng = Random(seed)
    words = prose(seed, word_count).split(" ")
    for insult in insults:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def score_texts(model, texts):
    scored = make_docs(enumerate(texts)).select("doc_id", model.score())
    return [score for _, score in collect_sorted_rows(scored)]


@pytest.fixture(scope="module")
def sentence_model():
    rows = [
        (make_toxic_text(n, 8, [INSULTS[n % 5]] * (n % 3 == 0)), int(n % 3 == 0))
        for n in range(900)
    ]
    edge_cases = [(None, 1), ("", 1), ("text", None), rows[0], (rows[1][0], 1)]
    return train_on_sentences(make_df("text string, label int", rows + edge_cases))


def test_kernel_matches_brute_force_subsequence_enumeration():
    def extract_features(word):
        padded, weights = f"<{word}>", Counter()
        for a, b, c in combinations(range(len(padded)), 3):
            if c - a - 2 <= MAX_SKIPPED:
                weights[padded[a] + padded[b] + padded[c]] += DECAY ** (c - a + 1)
        norm = math.hypot(*weights.values())
        return Counter({key: value / norm for key, value in weights.items()})

    words = ["a", "ab", "banana", "bananas", "nitwit", "nitxwit", "éé中é", "a" * 30]
    features = list(map(extract_features, words))
    expected = [
        [sum(x[key] * y[key] for key in x) ** KERNEL_DEGREE for y in features[2:]]
        for x in features
    ]
    actual = SubsequenceKernel(pa.array(words[2:])).matrix(pa.array(words))
    assert actual == pytest.approx(np.array(expected), abs=1e-5)


def test_svm_converges_with_noisy_labels():
    features = np.random.default_rng(1).standard_normal((400, 60)).astype(np.float16)
    signs = np.sign(features[:, 0]) * np.where(np.arange(400) < 3, -1, 1)
    rows = [(int(sign > 0), row.tobytes()) for sign, row in zip(signs, features)]
    weights = fit_svm(
        make_df("label int, features binary", rows).coalesce(2), 60, 10, tolerance=1e-9
    )
    hinge_loss = np.maximum(1 - signs * (features @ weights), 0)
    assert weights == pytest.approx(20 * (signs * hinge_loss) @ features, abs=1e-3)


def test_detects_obfuscated_insults(sentence_model):
    obfuscated = [
        "NITWIT!",
        "n.i.t.w.i.t",
        "b u f f o o n",
        "block-head",
        "scum8bag",
        "imb*ecile",
    ]
    obfuscated += ["blockxhead", "buffooon", "imbeciles", "scuumbag", "nitqwit"]
    scores = score_texts(
        sentence_model, [make_toxic_text(n, 10, [w]) for n, w in enumerate(obfuscated)]
    )
    assert [word for word, score in zip(obfuscated, scores) if score < 0.5] == []
    assert (
        max(score_texts(sentence_model, [prose(n, 200) for n in range(1000, 1030)]))
        < 0.5
    )


def test_detects_insults_split_by_space(sentence_model):
    # These obfuscations are synthetic test data.
    split_insults = [
        f"{word[:n]} {word[n:]}" for word in INSULTS for n in range(1, len(word))
    ]
    texts = [
        make_toxic_text(n, 10, [w])
        for n, w in enumerate([*split_insults, "blo ckxhead", "scuum bag"])
    ]
    texts += [f"{'on ' * prefix_length}buf foon" for prefix_length in range(13, 18)]
    scores = score_texts(sentence_model, texts)
    assert [text for text, score in zip(texts, scores) if score < 0.5] == []


def test_words_are_not_concatenated_across_documents(sentence_model):
    texts = ["on imbe", "cile on"]
    individual_scores = [score_texts(sentence_model, [text])[0] for text in texts]
    assert score_texts(sentence_model, texts * 20) == pytest.approx(
        individual_scores * 20, abs=1e-5
    )


def test_most_non_toxic_word_pairs_are_pruned_before_landmark_comparison(
    sentence_model, monkeypatch
):
    compared_words = []
    original_blocks = SubsequenceKernel.blocks
    original_scores = WordScorer.scores

    def make_spy(method):
        def spy(self, words, **kwargs):
            compared_words.extend(words.to_pylist())
            return method(self, words, **kwargs)

        return spy

    monkeypatch.setattr(SubsequenceKernel, "blocks", make_spy(original_blocks))
    monkeypatch.setattr(WordScorer, "scores", make_spy(original_scores))
    texts = pa.array([prose("harmless", 20_000), "on buf foon"])
    assert replace(sentence_model)._toxic_sentences(texts).to_pylist() == [
        [],
        ["on buf foon"],
    ]
    assert "buffoon" in compared_words and len(compared_words) < 2000


@pytest.mark.parametrize("letters", ["ab", "abcdeé中𠀀"])
@pytest.mark.parametrize("landmarks", [1, 20, 300])
def test_pair_scores_do_not_exceed_upper_bounds(letters, landmarks):
    rng = Random(landmarks)
    random_words = [
        "".join(rng.choices(letters, k=rng.randint(1, 12))) for _ in range(400)
    ]
    landmark_words = pa.array(random_words[:landmarks])
    fragments = [
        fragment
        for word in random_words[:20]
        for fragment in (word[:3], word[3:])
        if fragment
    ]
    words = pa.array([*random_words[-40:], *fragments, "ab" * 300])
    coefficients = np.random.default_rng(landmarks).normal(1, 3, landmarks)
    pairs = np.indices((len(words), len(words))).reshape(2, -1)
    concatenated = pa.array(
        [left + right for left in words.to_pylist() for right in words.to_pylist()]
    )
    kernel = SubsequenceKernel(landmark_words)
    scorer = WordScorer(landmark_words, coefficients)
    exact_scores = kernel.matrix(concatenated) @ coefficients
    profiles = unpack_profiles(scorer.profiles(words))

    assert profiles["score"] == pytest.approx(
        kernel.matrix(words) @ coefficients, abs=1e-9
    )
    assert (scorer.bounds(words, profiles, pairs) >= exact_scores).all()
    actual = scorer.scores(concatenated, above=0.5).to_numpy()
    assert np.maximum(actual, 0.5) == pytest.approx(
        np.maximum(exact_scores, 0.5), abs=1e-9
    )


def test_detects_toxic_sentence_at_end_of_long_document(sentence_model):
    docs = make_docs([(1, f"{prose(1, 30_000)} the end. What a Buffoon!")])
    score, sentences = docs.select(
        sentence_model.score(), sentence_model.toxic_sentences()
    ).first()
    assert score > 0.5 and sentences == ["what a buffoon"]


def test_only_suspect_sentences_inherit_toxic_document_label():
    rows = [("Good day. You nitwit! Bye", 1)] * 20 + [
        ("Good day. You friend! Bye", 0)
    ] * 79
    sentences = label_sentences(make_df("text string, label int", rows))
    assert Counter(collect_sorted_rows(sentences)) == {
        ("you nitwit", 1): 20,
        **{(text, 0): 79 for text in ("good day", "you friend", "bye")},
    }


def test_document_trained_model_handles_edge_cases_after_save_and_load(spark, tmp_path):
    texts = [
        make_toxic_text(n, 100, Random(n).sample(INSULTS, 2 * (n % 5 == 0)))
        for n in range(400)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (doc_id, 0) for doc_id, _ in edge_case_rows()
    ]
    docs = make_docs([*enumerate(texts), *edge_case_rows()])
    trained_model = train_on_documents(
        docs, make_labels([*label_rows, (-99, 1), (1, None)])
    )
    trained_model.save(spark, str(tmp_path / "m"))
    model = ToxicityModel.load(spark, str(tmp_path / "m"))

    flagged = [
        n for n, score in enumerate(score_texts(model, texts[300:])) if score >= 0.5
    ]
    assert flagged == list(range(0, 100, 5))
    scores = score_texts(model, [text for _, text in edge_case_rows()])
    assert scores[:6] == [0.0] * 6 and all(0 <= score < 0.5 for score in scores)
    assert (
        score_texts(model, [f"{prose('long', 10_000)} nitwit. Such a scumbag!"])[0]
        > 0.5
    )
    assert score_texts(model, []) == []


@pytest.mark.parametrize("marks", [[], [(1, 0)]])
def test_predicts_non_toxic_without_positive_examples(marks):
    model = train_on_documents(make_docs([(1, "a nitwit")]), make_labels(marks))
    assert max(score_texts(model, ["a nitwit", None])) < 0.5


def test_recall_and_false_positives_on_held_out_sample_documents(spark, folders):
    labels = read_column(folders["sample"], "labels", "toxic")
    predictions = collect_sorted_rows(
        queries.toxicity_scores(spark, folders["sample"]).filter("held_out")
    )
    confusion_matrix = Counter(
        (labels.get(doc_id), predicted) for doc_id, _, _, predicted in predictions
    )
    assert confusion_matrix[1, 1] > confusion_matrix[1, 0]
    assert confusion_matrix[0, 1] <= 0.05 * confusion_matrix[0, 0]
