"""Test benchmark decontamination against a brute-force sliding-window search."""

import re
from random import Random

import pytest

from growthflow.llm import decontamination, queries
from growthflow.llm.decontamination import drop_contaminated, find_contamination
from growthflow.operators import joins
from growthflow.scratch import materialize
from tests.llm.corpus import make_docs, edge_case_rows, prose, run_sql
from tests.support.comparisons import assert_same_table
from tests.support.rows import make_df, sort_rows, collect_sorted_rows

REPORT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def make_items(rows):
    return make_df("item_id bigint, text string", rows)


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(rows, items, window_size):
    item_ids_by_window = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(1, len(words) - window_size + 1) if words else 0):
            item_ids_by_window.setdefault(
                tuple(words[start : start + window_size]), set()
            ).add(item_id)
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matched_positions, matched_ids = set(), set()
        for length in set(map(len, item_ids_by_window)):
            for start in range(len(words) - length + 1):
                if (
                    window := tuple(words[start : start + length])
                ) in item_ids_by_window:
                    matched_positions = matched_positions | set(
                        range(start, start + length)
                    )
                    matched_ids = matched_ids | item_ids_by_window[window]
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        ), is_contaminated


@pytest.mark.parametrize(
    ("size", "shingle", "broadcast_limit"),
    [
        (13, 4, joins.BROADCAST_LIMIT_BYTES),
        (5, 1, joins.BROADCAST_LIMIT_BYTES),
        (6, 3, 0),
    ],
)
def test_contamination_matches_brute_force_search(
    monkeypatch, size, shingle, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    if not broadcast_limit:
        monkeypatch.setattr("growthflow.llm.decontamination._FILTER_CELLS", 4)
    rng = Random(size)

    def generate_text(num_words):
        return "".join(rng.choices(["a ", "A,", "b_", "É ", "é-"], k=num_words))

    items = [(n, generate_text(n + 3)) for n in range(16)] + [
        (2, prose("one")[90:300]),
        (None, "12, 34"),
    ]
    items += [(20, None), (21, "..."), (22, "中文"), (100, items[3][1]), items[5]]
    texts = [
        generate_text(n % 60) + rng.choice(items[:16])[1][n % 3 :] for n in range(90)
    ]
    rows = [*enumerate(texts), *edge_case_rows()]

    result = find_contamination(
        make_docs(rows), make_items(items), size, shingle_words=shingle
    )
    assert collect_sorted_rows(result, *REPORT_COLUMNS) == sort_rows(
        brute_force(rows, items, size)
    )


def test_five_percent_overlap_is_contaminated_even_at_end_of_document():
    passage = " ".join(f"Q{n}" for n in range(13))
    rows = [(1, "w " * 247 + passage), (1, "w " * 248 + passage)]
    rows += [(None, passage), (3, passage[:-4])]
    docs = make_docs(rows + edge_case_rows())
    benchmark = make_items([(7, f"{passage.lower()} more")])
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark)
    ) == collect_sorted_rows(make_docs(rows[1::2] + edge_case_rows()))
    spans = collect_sorted_rows(
        find_contamination(docs, benchmark).filter("n_hit > 0"), "spans"
    )
    assert spans == [([(0, 13)],), ([(247, 260)],), ([(248, 261)],)]


def test_splits_words_only_on_non_alphanumeric_ascii():
    code_points = [*range(0x180), 0x2003, 0x212A, 0xFFFD, 0xFFFF, 0x1F600, 0x10FFFF]
    rows = [(cp, f"A{chr(cp)}b") for cp in code_points]
    items = [(1, "a b"), (2, "akb")]
    result = find_contamination(make_docs(rows), make_items(items))
    assert collect_sorted_rows(result, *REPORT_COLUMNS) == sort_rows(
        brute_force(rows, items, 13)
    )


def test_reports_each_null_short_and_duplicate_row_once_across_shingle_sizes():
    items = [(1, "a"), (2, "b c"), (3, "c d e"), (4, "d e f g h")]
    rows = [
        (1, None),
        (1, ""),
        (2, "..."),
        (None, "b c"),
        (None, "b"),
        *[(3, "c d e f g h")] * 2,
    ]
    result = find_contamination(make_docs(rows), make_items(items))
    assert collect_sorted_rows(result, *REPORT_COLUMNS) == sort_rows(
        brute_force(rows, items, 13)
    )


def test_texts_are_tokenized_once_and_hashed_in_one_codegen_stage(capsys):
    windows = materialize(make_df("window string", [("a b",), ("a b c d e",)]))
    docs = materialize(make_docs([(1, "a b c d e f")]))
    occurrences = decontamination._find_shingle_occurrences(
        docs, decontamination._explode_window_shingles(windows, 4)
    )
    occurrences.collect()
    occurrences.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]

    assert plan.count("regexp_extract_all") == 1
    assert "lambdafunction" not in plan
    plan_nodes = plan[
        plan.index("BroadcastHashJoin") : plan.index("ColumnarToRow")
    ].splitlines()[1:]
    assert len({re.search(r"\*\(\d+\)", node)[0] for node in plan_nodes}) == 1


def test_handles_empty_tables():
    assert (
        collect_sorted_rows(drop_contaminated(make_docs([]), make_items([(1, "a")])))
        == []
    )
    result = find_contamination(make_docs([(1, "a b")]), make_items([]))
    assert collect_sorted_rows(result, *REPORT_COLUMNS) == [(1, 2, 0, [], False)]


def test_benchmark_overlap_matches_reference_sql_on_sample_data(spark, folders):
    expected = run_sql(
        folders["sample"], queries.get_reference_sql("benchmark_overlap")
    )
    assert_same_table(
        queries.benchmark_overlap(spark, folders["sample"]).toArrow(), expected
    )
    assert any(expected["contaminated"].to_pylist())
