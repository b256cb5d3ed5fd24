"""Tests for catalog queries against their SQL definitions on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from growthflow.plans import catalog
from growthflow.plans.definitions import load_definition, has_definition
from tests.support.comparisons import assert_same_table, run_sql

QUERIES = catalog()
QUERIES_WITH_SQL = [name for name in QUERIES if has_definition(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_definition(name)]


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently, since query planning dominates their runtime."""

    def run_query(folder, name):
        return QUERIES[name](spark.newSession(), folders[folder]).toArrow()

    selected_params = [
        i.callspec.params for i in request.session.items if "results" in i.fixturenames
    ]
    cases = [(params["folder"], params["name"]) for params in selected_params]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(results, folders, folder, name):
    expected = run_sql(folders[folder], load_definition(name))
    assert_same_table(results[folder, name].result(), expected)
    assert len(expected) > 0 or folder == "empty"


@pytest.mark.parametrize("folder", ["empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_estimates_and_models_return_no_rows_for_empty_input(results, folder, name):
    assert len(results[folder, name].result()) == 0


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in QUERIES.items():
        assert f"`{name}`" in docs and query.__doc__.splitlines()[0] in docs
