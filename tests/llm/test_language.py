"""Test language identification: FTRL updates, held-out accuracy and calibration."""

import numpy as np
import pytest
from pyspark.sql.functions import array, inline

from growthflow.llm import queries
from growthflow.llm.language import Ftrl, LanguageIdentifier, train_language_identifier
from tests.llm.corpus import SYLLABLES, read_column, make_docs, edge_case_rows, prose
from tests.support.rows import collect_sorted_rows

LANGUAGES = list(SYLLABLES)
LANGUAGE_SCHEMA_SUFFIX = ", lang string"


def make_language_rows(doc_ids, num_words):
    return [
        (n, prose(n, num_words, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in doc_ids
    ]


def collect_predictions(model, rows):
    docs = make_docs(row[:2] for row in rows)
    return collect_sorted_rows(docs.select("doc_id", inline(array(model.predict()))))


@pytest.fixture(scope="module")
def model():
    labeled_edge_cases = [
        (*row, None if row[0] == -50 else "en") for row in edge_case_rows()
    ]
    return train_language_identifier(
        make_docs(
            make_language_rows(range(150), 60) + labeled_edge_cases,
            LANGUAGE_SCHEMA_SUFFIX,
        )
    )


def test_ftrl_step_matches_hand_computed_weights():
    optimizer = Ftrl(rate=1, smoothing=1, l1=0.25, l2=1)
    state = optimizer.step(np.zeros((2, 2, 2)), np.array([[2.0, 0.4]]), np.array([0]))
    assert optimizer.weights(state).tolist() == [[0.25, -0.25], [0, 0]]


def test_sparse_model_classifies_unseen_texts(model):
    rows = make_language_rows(range(1000, 1150), 5)
    assert [predicted for _, predicted, _ in collect_predictions(model, rows)] == [
        row[2] for row in rows
    ]
    assert 0 < np.count_nonzero(model.weights) < 0.05 * model.weights.size


def test_prediction_uses_full_text(model):
    text = f"{prose(1, 2000, 'en')} {prose(2, 9000, 'de')}"
    assert collect_predictions(model, [(1, text)])[0][1] == "de"


def test_scores_are_calibrated_when_labels_are_noisy():
    def make_noisy_rows(doc_ids):
        return [
            (n, text, LANGUAGES[n // 3 % 3] if n % 5 < 2 else true_language)
            for n, text, true_language in make_language_rows(doc_ids, 4)
        ]

    model = train_language_identifier(
        make_docs(make_noisy_rows(range(3000)), LANGUAGE_SCHEMA_SUFFIX)
    )
    rows = make_noisy_rows(range(5000, 6500))
    _, predicted_languages, scores = zip(*collect_predictions(model, rows))
    accuracy = np.mean(
        [language == row[2] for language, row in zip(predicted_languages, rows)]
    )
    assert 0.6 < accuracy < 0.8
    assert np.mean(scores) == pytest.approx(accuracy, abs=0.08)


def test_handles_edge_case_rows_before_and_after_model_reload(spark, model, tmp_path):
    predictions = collect_predictions(model, edge_case_rows())
    undetermined = [
        (doc_id, score) for doc_id, language, score in predictions if language == "und"
    ]
    assert undetermined == [(doc_id, 0.0) for doc_id in (*range(-100, -94), None)]
    assert len(predictions) == len(edge_case_rows()) and all(
        0 <= row[2] <= 1 for row in predictions
    )
    model.save(spark, str(tmp_path / "model"))
    loaded_model = LanguageIdentifier.load(spark, str(tmp_path / "model"))
    assert collect_predictions(loaded_model, edge_case_rows()) == predictions


def test_filter_keeps_high_confidence_texts_in_requested_languages(model):
    rows = [row[:2] for row in make_language_rows(range(3), 40)] + [
        (3, "λόγος " * 500),
        (4, None),
    ]
    assert collect_sorted_rows(model.keep(make_docs(rows))) == collect_sorted_rows(
        make_docs(rows[:3])
    )
    assert collect_sorted_rows(
        model.keep(make_docs(rows), wanted=["de"]), "doc_id"
    ) == [(1,)]


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "ein", "de")], ("de", 1.0))]
)
def test_trains_on_zero_or_one_language(rows, expected):
    model = train_language_identifier(make_docs(rows, LANGUAGE_SCHEMA_SUFFIX))
    assert collect_predictions(model, [(1, "nie eine")]) == [(1, *expected)]
    assert collect_predictions(model, []) == []


def test_held_out_accuracy_on_sample_data(spark, folders):
    true_languages = read_column(folders["sample"], "documents", "lang")
    predictions = collect_sorted_rows(
        queries.document_languages(spark, folders["sample"]).filter("held_out")
    )
    assert (
        np.mean(
            [
                language == true_languages[doc_id]
                for doc_id, _, language, _ in predictions
            ]
        )
        >= 0.98
    )
