"""Helpers for computing independent reference results in DuckDB and asserting against them."""

import math

import duckdb
import pyarrow as pa

from growthflow.plans.definitions import with_dependencies
from growthflow.sources.folder import table_path
from tests.support.rows import INPUT_TABLES, sort_rows


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a self-contained DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for spec in INPUT_TABLES:
            connection.read_parquet(table_path(data_dir, spec)).create_view(spec.name)
        return connection.sql(query).to_arrow_table()


def collect_sql_rows(data_dir: str, dependencies: str, query: str) -> list[tuple]:
    """Run a query that depends on the library's SQL definitions and return its sorted rows."""
    return arrow_to_rows(
        run_sql(data_dir, with_dependencies(f"-- uses: {dependencies}\n{query}"))
    )


def arrow_to_rows(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a sorted list of tuples."""
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, allowing for floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(arrow_to_rows(actual), arrow_to_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_estimates_close(
    actual: list[tuple],
    expected: list[tuple],
    num_estimates: int,
    share: float,
    at_least: int,
) -> None:
    """Assert that rows match, allowing a tolerance in the last ``num_estimates`` columns.

    The tolerance is the larger of ``share`` (relative) and ``at_least`` (absolute).
    """
    assert [row[:-num_estimates] for row in actual] == [
        row[:-num_estimates] for row in expected
    ]
    for actual_row, expected_row in zip(actual, expected):
        for estimate, exact in zip(
            actual_row[-num_estimates:], expected_row[-num_estimates:]
        ):
            assert abs(estimate - exact) <= max(
                share * exact, at_least
            ), f"{actual_row} != {expected_row}"


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
