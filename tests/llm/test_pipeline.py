"""Tests that each pipeline stage drops the expected rows and leaves the rest unchanged."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tokenizers

import corpus_pipeline
from growthflow.llm.__main__ import main
from growthflow.llm.queries import TOKENIZER_FILE, read_table
from growthflow.scratch import materialize
from tests.llm.corpus import SYLLABLES, make_docs, mutate_text, edge_case_rows, prose
from tests.support.rows import make_arrow_table, sort_rows, collect_sorted_rows

LANGUAGE_SCHEMA_SUFFIX = ", lang string"
LANGUAGES = list(SYLLABLES)
CLEAN_DOCS = [
    (n, prose(n, 150, LANGUAGES[n % 3]), LANGUAGES[n % 3] if n else None)
    for n in range(60)
]
REJECTED_DOCS_BY_STAGE = {
    "quality_rules": [
        (100, prose("short", 10), "en"),
        (101, prose("loop", 10) * 9, "en"),
    ],
    "language_id": [(102, " ".join(map(str, range(50))), "en")],
    "near_dedup": [
        (103, *CLEAN_DOCS[3][1:]),
        (104, mutate_text(CLEAN_DOCS[4][1], 1, 1), CLEAN_DOCS[4][2]),
    ],
    "decontamination": [(105, f"{prose('host', 100)} {prose('item', 30)}", "en")],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": (
            "doc_id bigint, text string" + LANGUAGE_SCHEMA_SUFFIX,
            sum(REJECTED_DOCS_BY_STAGE.values(), CLEAN_DOCS),
        ),
        "labels": (
            "doc_id bigint, quality int",
            [(n, int(n < 100)) for n in (1, 2, 101)],
        ),
        "benchmark": ("item_id bigint, text string", [(1, prose("item", 30))]),
    }
    for name, table in tables.items():
        pq.write_table(make_arrow_table(*table), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_filter_drops_only_expected_rows_including_edge_cases(spark, data_dir):
    edge_cases = [(*row, None) for row in edge_case_rows()]
    rows = collect_sorted_rows(read_table(spark, data_dir, "documents")) + edge_cases
    rejected_edge_cases = {
        "quality_rules": [
            row for row in edge_cases if len((row[1] or "").split()) < 20
        ],
        "near_dedup": [
            (-40, prose("repeated"), None),
            (-30, max(prose("one"), prose("other")), None),
        ],
    }
    docs = make_docs(rows, LANGUAGE_SCHEMA_SUFFIX)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for row in REJECTED_DOCS_BY_STAGE[name] + rejected_edge_cases.get(name, []):
            rows.remove(row)
        docs = materialize(stage(spark, docs, data_dir))
        expected = make_docs(rows, LANGUAGE_SCHEMA_SUFFIX)
        assert (docs.columns, collect_sorted_rows(docs)) == (
            expected.columns,
            collect_sorted_rows(expected),
        ), name


def test_pipeline_outputs_tokenized_clean_documents(spark, data_dir):
    tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    encoded = [
        (n, tokenizer.encode(text, add_special_tokens=False).ids)
        for n, text, _ in CLEAN_DOCS
    ]
    expected = sort_rows((n, ids, len(ids)) for n, ids in encoded)
    assert collect_sorted_rows(corpus_pipeline.run(spark, data_dir)) == expected


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_empty_input(spark, data_dir, stage):
    assert (
        collect_sorted_rows(
            stage(spark, make_docs([], LANGUAGE_SCHEMA_SUFFIX), data_dir)
        )
        == []
    )


def test_cli_runs_single_operator(spark, data_dir, tmp_path):
    main(["backoff_scores", data_dir, str(tmp_path / "scores")], spark)
    scored = spark.read.parquet(str(tmp_path / "scores"))
    assert collect_sorted_rows(scored, "doc_id") == collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
