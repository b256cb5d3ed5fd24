"""Tests for text metrics against a Python reference, and for the false rejection rate bound."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from random import Random

from pyspark.sql.functions import array, col, inline

from growthflow.llm import queries
from growthflow.llm.quality_rules import (
    allowed_failures,
    calibrate,
    compute_text_metrics,
)
from tests.llm.corpus import read_column, make_docs, make_labels, edge_case_rows, prose
from tests.support.rows import make_df, sort_rows, collect_sorted_rows

LANGUAGE_COLUMN_DDL = ", lang string"


def compute_expected_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    base_metrics = (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *base_metrics, len(set(words)), len(lines)


def make_text_with_symbols(seed, symbol_count):
    """Build a text of 100 distinct, equal-length words so that only the symbol metric varies."""
    return " ".join(
        f"{seed:05}{n:02}{'#' if n < symbol_count else 'x'}" for n in range(100)
    )


def test_text_metrics_match_python_reference():
    rng = Random(4)
    fragments = ["a ", "a ", "a\n", "b\t", "#|\r\n", "\n", "é😀\u00a0\x0b"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(400)]
    rows = [*enumerate([*texts, "a " * 8, "a " * 9]), *edge_case_rows()]
    actual = make_docs(rows).select("doc_id", inline(array(compute_text_metrics())))
    assert collect_sorted_rows(actual) == sort_rows(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )


def test_allowed_failures_matches_exact_binomial_bound():
    def compute_exact_bound(trials):
        terms = (
            math.comb(trials, k) * 19 ** (trials - k) for k in range(trials // 20 + 1)
        )
        return (
            sum(
                Fraction(mass, 20**trials) <= Fraction(1, 100)
                for mass in accumulate(terms)
            )
            - 1
        )

    sample_sizes = [1, 89, 90, 129, 130, 1000, 16_000]
    actual = make_df("n bigint", zip(sample_sizes)).select(
        "n", allowed_failures(col("n"), 0.05, 0.01)
    )
    assert collect_sorted_rows(actual) == [
        (n, compute_exact_bound(n)) for n in sample_sizes
    ]
    assert (compute_exact_bound(89), compute_exact_bound(90)) == (-1, 0)


def test_false_rejection_rate_is_bounded_per_stratum():
    rng, rows, label_rows = Random(7), [], []
    # Good texts in the second stratum have nearly as many symbols as bad ones; the last stratum has few labels.
    group_specs = [
        ("en", 1, 5, 1500),
        (None, 1, 30, 600),
        ("en", 0, 40, 900),
        ("rare", 1, 60, 20),
    ]
    for language, label, mean_symbols, count in group_specs:
        for n in range(2 * count):
            label_rows += [(len(rows), label)] * (n % 2)
            text = make_text_with_symbols(len(rows), rng.gauss(mean_symbols, 5))
            rows.append((len(rows), text, language, label))
    docs = make_docs(rows, LANGUAGE_COLUMN_DDL + ", truth int")

    rules = calibrate(
        docs, make_labels([*label_rows, *label_rows[:9], (None, 1), (0, None), (2, 7)])
    )
    kept_counts = Counter(
        collect_sorted_rows(rules.keep(docs).filter("doc_id % 2 = 0"), "lang", "truth")
    )
    assert kept_counts["en", 1] >= 0.99 * 1500 and kept_counts["en", 0] <= 0.1 * 900
    assert 0.95 * 600 <= kept_counts[None, 1] < 600
    assert kept_counts["rare", 1] == 20
    (_, signal, strict_cutoff), (_, _, lenient_cutoff) = collect_sorted_rows(
        rules.cutoffs()
    )
    assert signal == "symbols" and strict_cutoff < 0.35 < lenient_cutoff
    assert collect_sorted_rows(rules.judge(docs).select("exceeded").distinct()) == [
        ("",),
        ("symbols",),
    ]


def test_only_base_rules_apply_without_labels():
    def make_words(start, count):
        return " ".join(map(str, range(start, start + count))) + " "

    boundary_texts = [
        make_words(0, 19),
        make_words(0, 20),
        *[make_words(0, 15) * 2 + make_words(20, n) for n in (70, 69)],
    ]
    rows = [(*row, None) for row in [*enumerate(boundary_texts), *edge_case_rows()]]
    docs = make_docs(rows, LANGUAGE_COLUMN_DDL)
    rules = calibrate(docs, make_labels([]))

    verdicts = collect_sorted_rows(
        rules.judge(docs).filter("doc_id >= 0"), "doc_id", "base_failed", "kept"
    )
    assert verdicts == [
        (0, True, False),
        (1, False, True),
        (2, False, True),
        (3, True, False),
    ]
    expected_rows = [
        row
        for row in rows
        if row[0] in (1, 2, -30, -40, -50) or row[1] == prose("no id")
    ]
    assert collect_sorted_rows(rules.keep(docs)) == collect_sorted_rows(
        make_docs(expected_rows, LANGUAGE_COLUMN_DDL)
    )


def test_empty_input_returns_no_rows():
    docs = make_docs([], LANGUAGE_COLUMN_DDL)
    assert collect_sorted_rows(calibrate(docs, make_labels([(1, 1)])).judge(docs)) == []


def test_rejects_low_quality_sample_documents_with_few_false_rejections(spark, folders):
    labels = read_column(folders["sample"], "labels", "quality")
    verdicts = queries.quality_verdicts(spark, folders["sample"]).filter(
        "NOT base_failed"
    )
    confusion_matrix = Counter(
        (labels.get(i), kept)
        for i, kept in collect_sorted_rows(verdicts, "doc_id", "kept")
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]
