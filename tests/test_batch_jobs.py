"""Tests for the output, metrics and idempotency of batch jobs that write data."""

from datetime import date, timedelta
from pathlib import Path
from random import Random
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from growthflow.jobs import archive, compaction, quarantine, sketches, statuses
from growthflow.jobs.backfill import backfill
from growthflow.jobs.export import SUMMARY_FILE, WINDOWS_FILE
from growthflow.jobs.refresh import refresh_all
from growthflow.jobs.repair import repair_windows
from growthflow.operators import estimates
from growthflow.operators.growth import growth_statuses, growth_summary
from growthflow.schemas import EVENTS, HISTORY, WINDOWS
from growthflow.sinks.warehouse import Warehouse
from growthflow.streaming.publisher import PUBLISHED
from tests.support.rows import (
    make_monthly_events_df,
    parse_timestamp,
    element,
    make_event,
    make_events_df,
    make_df,
    make_message,
    parse_month,
    make_poll,
    collect_sorted_rows,
    write_data_folder,
)


def list_parquet_files(warehouse):
    return sorted(Path(warehouse.root).rglob("*.parquet"))


def test_backfill_resumes_interrupted_load(warehouse, reports):
    rows = [
        ("ann", "2023-01-01"),
        ("", "x"),
        ("", "x"),
        ("bob", "2023-01-01"),
        ("cy", None),
    ]
    backfill(make_df(HISTORY.ddl, rows[:3]), warehouse, report=reports)
    first_load = collect_sorted_rows(warehouse.table(EVENTS).read())
    for _ in range(2):
        backfill(make_df(HISTORY.ddl, rows), warehouse, report=reports)

    assert reports["backfill"] == [
        {"prepared": 1, "written": 1, "total": 1},
        {"prepared": 2, "written": 1, "total": 2},
        {"prepared": 2, "written": 0, "total": 2},
    ]
    assert set(first_load) < set(collect_sorted_rows(warehouse.table(EVENTS).read()))
    assert collect_sorted_rows(warehouse.table(quarantine.BAD_HISTORY).read()) == [
        *[("", "x", "no_user")] * 2,
        ("cy", None, "no_month"),
    ]
    counts_by_reason = {"no_user": 2, "no_month": 1, "bad_month": 0}
    assert reports[quarantine.BAD_HISTORY.name][-1] == {
        **counts_by_reason,
        "written": 0,
    }


def test_compaction_sorts_month_partitions_by_login_and_preserves_rows(warehouse):
    rng = Random(1)
    table = warehouse.parquet_table(EVENTS)
    for _ in range(3):
        timestamps = [
            parse_timestamp("2024-01-01") + timedelta(days=rng.uniform(0, 60))
            for _ in range(40)
        ]
        table.append(
            make_events_df(*[make_event(rng.choice("abcde"), ts) for ts in timestamps])
        )
    rows_before = collect_sorted_rows(table.read())

    partitions_df = compaction.summarize_month_partitions(
        compaction.compact_events(warehouse)
    )
    assert collect_sorted_rows(table.read()) == rows_before
    assert collect_sorted_rows(partitions_df, "activity_month", "logins") == [
        (date(2024, n, 1), 5) for n in (1, 2)
    ]
    for file in table.read().inputFiles():
        columns = pq.ParquetFile(file.removeprefix("file://")).read().to_pydict()
        assert columns["actor_login"] == sorted(columns["actor_login"])
        assert all(f"={ts:%Y-%m}-01/" in file for ts in columns["event_created_at"])

    files_before = list_parquet_files(warehouse)
    compaction.compact_events(warehouse)
    assert list_parquet_files(warehouse) == files_before


def test_compaction_rewrites_only_changed_partitions(spark, warehouse, reports):
    table = warehouse.parquet_table(EVENTS)
    table.append(make_monthly_events_df(ann="2024-01 2024-02 2024-03"))
    compaction.compact_events(warehouse, reports)
    table.append(make_monthly_events_df(bob="2024-02 2024-04"))
    rows_before = collect_sorted_rows(table.read())
    compaction.compact_events(warehouse, reports)

    assert reports.written("compaction") == [3, 3]
    partition_dirs = {Path(file).parent for file in table.read().inputFiles()}
    version_by_month = {
        path.name[-5:-3]: int(path.parent.name) for path in partition_dirs
    }
    assert version_by_month == {"01": 1, "02": 2, "03": 1, "04": 2}
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.sql(f"FROM {table.sql_relation()}"))
        == rows_before
    )
    assert table.insert_absent(make_events_df(*rows_before)) == 0

    table.append(
        make_events_df(make_event("cy", "2024-05-01", event_id=rows_before[0][0]))
    )
    with pytest.raises(compaction.CompactionError, match="repeat"):
        compaction.compact_events(warehouse)


def test_archiving_recovers_from_failure_and_is_idempotent(
    warehouse, reports, monkeypatch
):
    rows_to_retain = [
        make_event("ann", "2024-01-05", event_id="10"),
        make_event("ann", "2024-01-09", repo="org/other", event_id="11"),
        make_event("x[bot]", "2024-03-01", event_id="12"),
    ]
    rows_to_archive = [
        make_event("x[bot]", "2024-02-29 23:59:59", event_id="8"),
        make_event("ann", "2024-01-05", event_id="9"),
    ]
    table = warehouse.parquet_table(EVENTS)
    table.append(make_events_df(*rows_to_retain, *rows_to_archive))
    compaction.compact_events(warehouse)
    rows_before = collect_sorted_rows(table.read())
    summary_before = collect_sorted_rows(growth_summary(table.read()))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(
            archive, "write_by_month", Mock(side_effect=OSError("made to fail"))
        )
        archive.archive_events(warehouse, "2024-03-01")
    assert collect_sorted_rows(table.read()) == rows_before

    archive.archive_events(warehouse, "2024-03-01", reports)
    files_before = list_parquet_files(warehouse)
    archive.archive_events(warehouse, "2024-03-01", reports)
    assert list_parquet_files(warehouse) == files_before
    assert reports[archive.ARCHIVE.name] == [
        {"moved": 2, "kept": 3},
        {"moved": 0, "kept": 3},
    ]
    assert collect_sorted_rows(table.read()) == rows_before[:3]
    assert (
        collect_sorted_rows(warehouse.table(archive.ARCHIVE).read()) == rows_before[3:]
    )
    assert collect_sorted_rows(growth_summary(table.read())) == summary_before


@pytest.mark.parametrize(
    "rows", [[], [make_event("ann", "2024-01-05", kind="WatchEvent")]]
)
def test_archiving_can_leave_events_table_empty(spark, tmp_path, reports, rows):
    warehouse = Warehouse.temporary(
        spark, write_data_folder(tmp_path, raw_events=rows), EVENTS
    )
    archive.archive_events(warehouse, "2024-03-01", reports)
    assert reports[archive.ARCHIVE.name] == [{"moved": len(rows), "kept": 0}]
    assert collect_sorted_rows(warehouse.table(EVENTS).read()) == []
    assert collect_sorted_rows(warehouse.table(archive.ARCHIVE).read()) == rows


@pytest.mark.parametrize(
    ("odd", "problem"),
    [
        # Synthetic rows that violate the events table's constraints.
        ([make_event("bob", "2024-04-01")] * 2, "1 events repeat"),
        ([make_event("bob", "2024-02-01")] * 2, "1 events repeat"),
        (
            [(None,) * 6, make_event("bob", "2024-02-01", repo=None)],
            "2 events have a null",
        ),
    ],
)
def test_archiving_rejects_duplicate_ids_and_nulls(spark, tmp_path, odd, problem):
    rows = [make_event("ann", "2024-01-05"), make_event("ann", "2024-01-06"), *odd]
    warehouse = Warehouse.temporary(
        spark, write_data_folder(tmp_path, raw_events=rows), EVENTS
    )
    with pytest.raises(compaction.CompactionError, match=problem):
        archive.archive_events(warehouse, "2024-03-01")
    assert collect_sorted_rows(warehouse.table(EVENTS).read()) == collect_sorted_rows(
        make_events_df(*rows)
    )


def test_archiving_rejects_rewrite_missing_an_active_month(warehouse, monkeypatch):
    def write_without_february(events_df, path):
        return compaction.write_by_month(
            events_df.filter("month(event_created_at) != 2"), path
        )

    monkeypatch.setattr(archive, "write_by_month", write_without_february)
    table = warehouse.parquet_table(EVENTS)
    table.append(make_monthly_events_df(ann="2024-01 2024-01 2024-02"))
    with pytest.raises(compaction.CompactionError, match="growth summary"):
        archive.archive_events(warehouse, "2024-03-01")
    assert table.read().count() == 3


def test_compaction_does_not_commit_rewrite_with_missing_rows(warehouse, monkeypatch):
    original_write = DataFrameWriter.parquet

    def write_and_delete_file(writer, path):
        original_write(writer, path)
        next(Path(path).rglob("*.parquet")).unlink()

    table = warehouse.parquet_table(EVENTS)
    table.append(make_monthly_events_df(ann="2024-01 2024-02"))
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_delete_file)
    with pytest.raises(
        compaction.CompactionError, match="1 events were written, but 2"
    ):
        compaction.compact_events(warehouse)
    assert table.read().count() == 2


def test_compaction_does_not_commit_rewrite_that_fails_validation(warehouse):
    table = warehouse.parquet_table(EVENTS)
    table.append(
        make_events_df(
            *[make_event(login, "2024-01-01", event_id="same") for login in "ab"]
        )
    )
    files_before = list_parquet_files(warehouse)
    with pytest.raises(compaction.CompactionError, match="repeat"):
        compaction.compact_events(warehouse)
    assert list_parquet_files(warehouse) == files_before
    assert table.read().count() == 2


def test_compaction_rejects_nulls_in_base_data(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, raw_events=[make_event("ann", "2024-01-01", kind=None)]
    )
    with pytest.raises(compaction.CompactionError, match="null"):
        compaction.compact_events(Warehouse.temporary(spark, data_dir, EVENTS))


def test_repair_upserts_only_incorrect_and_missing_windows(spark, tmp_path, reports):
    original_timestamp = parse_timestamp("2020-01-01")
    starts = [
        parse_timestamp("2025-01-01") + timedelta(minutes=10 * n) for n in range(6)
    ]
    data_dir = write_data_folder(
        tmp_path,
        raw_events=[make_event("ann", starts[n]) for n in (0, 1, 1, 3, 4)],
        stored_windows=[
            (starts[n], starts[n + 1], 1, 1, original_timestamp) for n in (1, 2, 3)
        ],
    )
    warehouse = Warehouse.temporary(spark, data_dir, EVENTS, WINDOWS)

    assert collect_sorted_rows(
        repair_windows(warehouse, reports).drop("window_end")
    ) == [
        (starts[0], 1, 1, None, "inserted"),
        (starts[1], 2, 1, 1, "updated"),
        (starts[2], 1, 1, 1, "kept"),
        (starts[3], 1, 1, 1, "confirmed"),
    ]
    repaired_rows = collect_sorted_rows(warehouse.table(WINDOWS).read())
    assert [row[-1] > original_timestamp for row in repaired_rows] == [
        True,
        True,
        False,
        False,
    ]

    repair_windows(warehouse, reports)
    assert reports.written("window_repair") == [2, 0]
    assert collect_sorted_rows(warehouse.table(WINDOWS).read()) == repaired_rows


def test_incremental_status_refresh_matches_full_rebuild(warehouse):
    initial_df = make_monthly_events_df(
        ann="2024-02 2024-04", bob="2024-04", cy="2024-01"
    )
    statuses.build_statuses(initial_df, warehouse)
    late_and_new_df = make_monthly_events_df(ann="2024-01 2024-03", dee="2024-06")

    assert collect_sorted_rows(
        statuses.refresh_statuses(late_and_new_df, warehouse)
    ) == [
        ("ann", parse_month("2024-01"), None, "new", "insert"),
        ("ann", parse_month("2024-02"), "new", "retained", "update"),
        ("ann", parse_month("2024-03"), "churned", "retained", "update"),
        ("ann", parse_month("2024-04"), "resurrected", "retained", "update"),
        ("ann", parse_month("2024-05"), None, "churned", "insert"),
        ("bob", parse_month("2024-05"), None, "churned", "insert"),
        ("dee", parse_month("2024-06"), None, "new", "insert"),
    ]
    rebuilt_df = growth_statuses(initial_df.union(late_and_new_df)).drop(
        "previous_active_month"
    )
    assert collect_sorted_rows(
        warehouse.table(statuses.GROWTH_STATUSES).read()
    ) == collect_sorted_rows(rebuilt_df)
    assert (
        collect_sorted_rows(statuses.refresh_statuses(late_and_new_df, warehouse)) == []
    )


def test_sketch_updates_process_each_event_once(warehouse, reports):
    table = warehouse.table(EVENTS)

    def update_and_estimate():
        sketches.update_daily_sketches(warehouse, reports)
        return estimates.estimated_growth(
            sketches.update_monthly_sketches(warehouse, reports)
        )

    table.append(make_monthly_events_df(ann="2024-01 2024-02", bob="2024-03"))
    update_and_estimate()
    table.append(make_monthly_events_df(ann="2024-02", bob="2024-02"))
    compaction.compact_events(warehouse)
    update_and_estimate()
    assert collect_sorted_rows(update_and_estimate()) == [
        (parse_month("2024-01"), 1, 1, 0, 0, 0, 1),
        (parse_month("2024-02"), 3, 1, 1, 0, 0, 2),
        (parse_month("2024-03"), 1, 0, 1, 0, 1, 1),
    ]
    assert reports.written(sketches.DAILY_SKETCHES.name) == [3, 1, 0]


def test_refresh_all_respects_source_precedence_and_is_idempotent(
    spark, tmp_path, reports
):
    page = [element(n, "from feed") for n in (1, 2, 3)] + [
        element(4, created_at="soon"),
        None,
    ]
    values = [
        make_message(n, "2025-09-02T11:00:00Z", actor_login="from log") for n in (1, 2)
    ]
    data_dir = write_data_folder(
        tmp_path / "data",
        raw_events=[make_event("stored", "2025-08-01", event_id="1")],
        event_messages=[
            (n, parse_timestamp("2025-09-02"), value) for n, value in enumerate(values)
        ],
        api_polls=[make_poll(1, page)],
        history_rows=[("from history", "2025-08-01"), ("ann", "never")],
    )
    warehouse = Warehouse.temporary(spark, data_dir, EVENTS)
    export_dir = tmp_path / "exports"

    refresh_all(data_dir, warehouse, str(export_dir), reports)
    stored_rows = collect_sorted_rows(
        warehouse.table(EVENTS).read(), "event_id", "actor_login"
    )
    assert [login for _, login in stored_rows] == [
        "stored",
        "from log",
        "from feed",
        "from history",
    ]
    assert (export_dir / SUMMARY_FILE).read_text().splitlines()[1:] == [
        "2025-08-01,2,0,0,0,2,",
        "2025-09-01,2,0,0,2,2,1.0",
    ]
    assert (
        "\n2025-09-02 11:00:00,2025-09-02 11:10:00,2,1,"
        in (export_dir / WINDOWS_FILE).read_text()
    )
    assert reports.written(PUBLISHED.name) == [4]
    for spec in (
        quarantine.BAD_FEED_ITEMS,
        quarantine.BAD_MESSAGES,
        quarantine.BAD_HISTORY,
    ):
        assert reports.written(spec.name) == [1]

    files_before = list_parquet_files(warehouse)
    refresh_all(data_dir, warehouse, str(export_dir), reports)
    assert list_parquet_files(warehouse) == files_before
    assert reports.written(SUMMARY_FILE) == [2, 2]
