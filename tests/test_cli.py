"""End-to-end CLI tests that run commands in sequence on one warehouse, as a scheduler would."""

import json

import pytest

from growthflow.cli import main
from growthflow.jobs.export import SUMMARY_FILE
from growthflow.jobs.quarantine import BAD_PAGE_FILES
from growthflow.jobs.sketches import MONTHLY_SKETCHES
from growthflow.jobs.statuses import GROWTH_STATUSES
from growthflow.jobs.views import SUMMARY_VIEW
from growthflow.plans.definitions import load_definition
from growthflow.schemas import EVENTS, WINDOWS
from growthflow.streaming.summary import read_summary
from growthflow.streaming.windows import EXACT_WINDOWS
from tests.support.comparisons import assert_same_table, run_sql
from tests.support.rows import (
    make_monthly_events_df,
    parse_timestamp,
    element,
    make_message,
    parse_month,
    collect_sorted_rows,
)


@pytest.fixture
def run(spark, warehouse, tmp_path):
    """Return a CLI runner that passes the warehouse path through an arguments file."""
    args_file = tmp_path / "settings"
    args_file.write_text(f"--warehouse\n{warehouse.root}\n")
    return lambda *args: main([*map(str, args), f"@{args_file}"], spark)


def test_pipeline_exports_summary_from_feed_pages_and_history(run, warehouse, tmp_path):
    pages_dir = tmp_path / "pages"
    history_file = tmp_path / "history.csv"
    pages_dir.mkdir()
    (pages_dir / "1.json").write_text(json.dumps([element("1")], indent=2))
    newer_element = element("2", "bob", created_at="2025-09-02T13:00:00Z")
    (pages_dir / "2.json").write_text(json.dumps([newer_element, element("1")]))
    (pages_dir / "2-retry.json").write_text(json.dumps([element("3", "dee")]))
    history_file.write_text("user_id,activity_month\nann,2025-08-01\ncy,2025-08-01\n")

    run("publish", "--pages", pages_dir, "org/lib", "--once")
    run("process", "--once")
    run("backfill", "--history", history_file, "--repo", "org/lib")
    run("summarize", "--once")
    run("compact", "--all")
    run("archive", "--before", "2025-09-01")
    run("repair")
    run("export", "--to", tmp_path / "exports")

    assert (tmp_path / "exports" / SUMMARY_FILE).read_text().splitlines()[1:] == [
        "2025-08-01,2,0,0,0,2,",
        "2025-09-01,1,1,0,1,2,1.0",
    ]
    assert collect_sorted_rows(warehouse.table(BAD_PAGE_FILES).read(), "file_name") == [
        ("2-retry.json",)
    ]
    assert collect_sorted_rows(read_summary(warehouse))[-1] == (
        parse_month("2025-09"),
        1,
        1,
        0,
        1,
        2,
        1.0,
    )
    assert collect_sorted_rows(warehouse.table(WINDOWS).read(), "window_start") == [
        (parse_timestamp("2025-09-02 12:00"),)
    ]


def test_live_command_reads_parquet_log(run, warehouse, log):
    log.add(make_message("1"), make_message("2", "2025-01-01T13:00:00Z"))
    run("live", "exact-windows", "--messages", log.path, "--once")
    assert collect_sorted_rows(
        warehouse.table(EXACT_WINDOWS).read(), "total_events"
    ) == [(1,)]


def test_derived_table_forecast_and_sql_commands(
    spark, run, warehouse, tmp_path, capsys
):
    events_table = warehouse.table(EVENTS)
    events_table.append(make_monthly_events_df(ann="2024-01 2024-02", bob="2024-01"))
    run("classify")
    with pytest.raises(ValueError, match="will not outlast"):
        run("views")
    run("views", "--allow-transient")
    events_table.append(make_monthly_events_df(ann="2024-03"))
    run("classify", "--since", "2024-01-01")
    run("sketch")
    run(
        "forecast",
        "churn",
        "--train",
        "--model",
        tmp_path / "model",
        "--to",
        tmp_path / "scores",
    )
    run(
        "sql",
        "SELECT user_id || ' left' FROM growth_classification WHERE status = 'churned'",
    )

    assert "bob left" in capsys.readouterr().out
    assert spark.newSession().table(SUMMARY_VIEW).count() == 3
    assert warehouse.table(GROWTH_STATUSES).read().count() == 5
    assert warehouse.table(MONTHLY_SKETCHES).read().count() == 3
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "scores")), "user_id"
    ) == [("ann",)]


def test_refresh_processes_data_folder(run, folders, tmp_path):
    run("refresh", "--data", folders["small"], "--to", tmp_path / "exports")
    assert len((tmp_path / "exports" / SUMMARY_FILE).read_text().splitlines()) > 1


def test_query_writes_result_to_parquet(spark, folders, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        ["query", "growth_ledger", "--data", folders["small"], "--to", output_path],
        spark,
    )
    expected = run_sql(folders["small"], load_definition("growth_ledger"))
    assert_same_table(spark.read.parquet(output_path).toArrow(), expected)


def test_unknown_query_exits_and_lists_valid_names(capsys):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", "anywhere"])
    assert "monthly_growth_summary" in capsys.readouterr().err
