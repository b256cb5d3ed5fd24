"""Test Stupid Backoff scoring against an in-memory reference model."""

import math
from collections import Counter

import pytest
import regex

from growthflow.llm.backoff import count_ngrams, score, score_leave_one_out
from tests.llm.corpus import make_docs, mutate_text, edge_case_rows, prose
from tests.support.rows import sort_rows, collect_sorted_rows

TEXTS = [*map(prose, range(30)), mutate_text(prose(0), 0, 9), "Th, (th) TH!", "th"]
ROWS = [*enumerate(TEXTS), *edge_case_rows()]


def tokenize(text):
    raw_tokens = regex.findall(r"[^ \t-\r]+", (text or "").replace("İ", "i").lower())
    return [
        m[0]
        for t in raw_tokens
        if (m := regex.search(r"[\pL\pM\pN](.*[\pL\pM\pN])?", t))
    ]


def reference_ngram_counts(text, order):
    words = tokenize(text)
    spans = [(i, i + n) for n in range(1, order + 1) for i in range(len(words) - n + 1)]
    return Counter(
        [()] * len(words) + [tuple(words[start:stop]) for start, stop in spans]
    )


def expected_scores(rows, corpus, order, without_own):
    corpus_counts = Counter()
    for _, text in corpus:
        corpus_counts.update(reference_ngram_counts(text, order))
    for doc_id, text in rows:
        words = tokenize(text)
        held_out_counts = reference_ngram_counts(text if without_own else "", order)
        log_score, backoff_count, oov_count = 0.0, 0, 0
        for stop in range(1, len(words) + 1):
            ngram = tuple(words[max(0, stop - order) : stop])
            while ngram and corpus_counts[ngram] == held_out_counts[ngram]:
                ngram = ngram[1:]
                backoff_count = backoff_count + 1
            context_count = corpus_counts[ngram[:-1]] - held_out_counts[ngram[:-1]]
            log_score += math.log10(
                (corpus_counts[ngram] - held_out_counts[ngram]) / context_count
                if ngram
                else 1 / (context_count + 1)
            )
            oov_count += not ngram
        yield doc_id, len(
            words
        ), backoff_count, oov_count, log_score + backoff_count * math.log10(0.4)


def assert_scores(result, expected):
    actual_rows = collect_sorted_rows(result.drop("perplexity"))
    expected_rows = sort_rows(expected)
    assert [row[:-1] for row in actual_rows] == [row[:-1] for row in expected_rows]
    assert [row[-1] for row in actual_rows] == pytest.approx(
        [row[-1] for row in expected_rows]
    )


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 10**6), (3, 10**6), (3, 9000), (5, 50_000)]
)
def test_leave_one_out_scores_match_reference_for_any_block_size(order, block_bytes):
    result = score_leave_one_out(make_docs(ROWS), order, block_bytes=block_bytes)
    assert_scores(result, expected_scores(ROWS, ROWS, order, without_own=True))


def test_scores_match_hand_computed_values():
    docs = make_docs([(1, "a b c"), (2, "a b a"), (3, None)])
    first_row, _, null_text_row = collect_sorted_rows(score_leave_one_out(docs))
    likelihood = (2 / 3) * (1 / 2) * (0.4**3 / 4)
    assert first_row == pytest.approx(
        (1, 3, 3, 1, math.log10(likelihood), likelihood ** (-1 / 3))
    )
    assert null_text_row == (3, 0, 0, 0, 0.0, None)


def test_saved_model_scores_unseen_documents(spark, tmp_path):
    count_ngrams(make_docs(ROWS[:20])).write.parquet(str(tmp_path / "counts"))
    result = score(
        make_docs(ROWS), spark.read.parquet(str(tmp_path / "counts")), block_bytes=9000
    )
    assert_scores(result, expected_scores(ROWS, ROWS[:20], 3, without_own=False))


def test_handles_empty_tables():
    assert collect_sorted_rows(score_leave_one_out(make_docs([]))) == []
    result = score(make_docs(ROWS[:2]), count_ngrams(make_docs([])))
    assert_scores(result, expected_scores(ROWS[:2], [], 1, without_own=False))
