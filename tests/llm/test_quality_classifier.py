"""Tests for the k-NN quality classifier's scoring and its accuracy on held-out documents."""

import zlib

import numpy as np
import pytest

from growthflow.llm import queries
from growthflow.llm.quality_classifier import (
    QualityClassifier,
    train_quality_classifier,
)
from growthflow.llm.training import sample_examples
from tests.llm.corpus import read_column, make_docs, make_labels, edge_case_rows, prose
from tests.support.rows import collect_sorted_rows

# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = (
    lambda text: " | ".join(text.split()),
    lambda text: "!! ".join(text.upper().split()),
    lambda text: " ".join(word for word in text.split()[:20] for _ in range(6)),
)
LABELLED_DOCS = [
    (n, prose(n), 1) if n % 4 else (n, TEXT_CORRUPTIONS[n % 3](prose(n)), 0)
    for n in range(400)
]


@pytest.fixture(scope="module")
def model():
    docs = make_docs([row[:2] for row in LABELLED_DOCS] + edge_case_rows())
    label_rows = [(n, label) for n, _, label in LABELLED_DOCS[:300]] + [
        (i, 1) for i, _ in edge_case_rows()
    ]
    return train_quality_classifier(
        docs, make_labels([*label_rows, (1, None), (9999, 0)])
    )


def score_documents(model, rows):
    return collect_sorted_rows(make_docs(rows).select("doc_id", model.score()))


def test_classifies_unseen_documents(model):
    scores = score_documents(model, [row[:2] for row in LABELLED_DOCS[300:]])
    assert [int(score >= 0.7) for _, score in scores] == [
        label for *_, label in LABELLED_DOCS[300:]
    ]


def test_score_matches_exact_cosine_weighted_knn():
    rows = [(n, prose(n, 30)) for n in range(300)]
    labels = make_labels((n, int(n % 3 == 0)) for n in range(300))
    model = train_quality_classifier(make_docs(rows), labels, neighbours=7)
    expected = []
    for similarities in model.vectors @ model.vectors.T:
        top_k = np.argsort(-similarities)[:7]
        expected.append(np.average(model.labels[top_k], weights=similarities[top_k]))
    actual = sorted(score for _, score in score_documents(model, rows))
    assert actual == pytest.approx(sorted(expected), abs=1e-4)


def test_duplicate_texts_get_identical_scores(model):
    scores = score_documents(
        model, [(n % 7, prose(n % 7, 3) + " | x" * (n % 7)) for n in range(600)]
    )
    assert len(set(scores)) == 7


def test_score_includes_all_tied_neighbours():
    ones = np.ones((4, 1), np.float32)
    model = QualityClassifier(
        ones, ones, np.array([1, 0, 1, 1]), np.ones(4), neighbours=1
    )
    assert score_documents(model, [(1, "any text")]) == [(1, 0.75)]


def test_edge_case_scores_are_valid_and_unchanged_after_save_and_load(
    spark, model, tmp_path
):
    scores = score_documents(model, edge_case_rows())
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert scores[0][1] == scores[1][1] == pytest.approx(model.labels.mean())
    model.save(spark, str(tmp_path / "model"))
    assert (
        score_documents(
            QualityClassifier.load(spark, str(tmp_path / "model")), edge_case_rows()
        )
        == scores
    )
    assert score_documents(model, []) == []


def test_empty_training_set_gives_neutral_scores():
    model = train_quality_classifier(make_docs([]), make_labels([(1, 1)]))
    assert score_documents(model, [(1, "text"), (2, None)]) == [(1, 0.5), (2, 0.5)]


def test_sampling_caps_size_and_preserves_minority_class():
    docs = make_docs((n, str(n)) for n in range(2000))
    labels = make_labels((n, int(n < 20)) for n in range(2000))
    counts = sample_examples(docs, labels, 100).groupBy("label", "population").count()
    assert collect_sorted_rows(counts) == [(0, 1980, 80), (1, 20, 20)]


def test_per_class_recall_on_held_out_sample_documents(spark, folders):
    labels = read_column(folders["sample"], "labels", "quality")
    rows = collect_sorted_rows(queries.quality_scores(spark, folders["sample"]))
    assert all(
        held_out == (zlib.crc32(b"%d" % i) % 4 == 2) for i, held_out, _, _ in rows
    )
    assert all(predicted == (score >= 0.7) for *_, score, predicted in rows)
    for label in (0, 1):
        is_correct = [
            p == label
            for i, held_out, _, p in rows
            if held_out and labels.get(i) == label
        ]
        assert np.mean(is_correct) >= 0.85
