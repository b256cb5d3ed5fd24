"""Tests of keyed tables, CSV exports and the shared checkpoint directory."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error, spark_partition_id

from growthflow import scratch
from growthflow.files import Folder
from growthflow.operators.keys import Probe
from growthflow.schemas import TableSpec
from growthflow.sinks import parquet_table
from growthflow.sinks.csv_file import read_lines, write_csv_file
from growthflow.sinks.warehouse import Warehouse
from tests.support.rows import parse_timestamp, make_df, collect_sorted_rows

NOTES_SPEC = TableSpec(
    "notes",
    {"id": "bigint", "text": "string", "written_at": "timestamp_ntz"},
    key=("id",),
    stamp="written_at",
)
REVISABLE_NOTES_SPEC = replace(NOTES_SPEC, revisable=True)


def make_notes_df(*rows):
    return make_df("id bigint, text string", rows)


def list_files(folder):
    return sorted(Path(folder).rglob("*"))


@pytest.fixture(params=["parquet", "jdbc"])
def table(request, warehouse, tmp_path):
    """Return an empty Parquet or JDBC table. JDBC uses in-memory Derby, which ships with Spark."""
    if request.param == "jdbc":
        url = f"jdbc:derby:memory:{tmp_path.name};create=true"
        warehouse = replace(warehouse, databases={NOTES_SPEC.name: {"url": url}})
    return warehouse.table(NOTES_SPEC)


def test_insert_absent_preserves_existing_rows_and_is_idempotent(table):
    assert collect_sorted_rows(table.read()) == []
    assert table.insert_absent(make_notes_df((1, "first"), (3, "first"))) == 2
    assert table.insert_absent(make_notes_df((1, "second"), (2, "second"))) == 1
    assert table.insert_absent(make_notes_df((1, "second"), (2, "second"))) == 0
    assert collect_sorted_rows(table.read(), "id", "text") == [
        (1, "first"),
        (2, "second"),
        (3, "first"),
    ]


def test_count_before_and_after_first_append(table):
    assert table.count() == 0
    table.sql_relation()
    assert table.count() == 0
    table.append(make_notes_df((1, "a"), (2, "b")))
    assert table.count() == 2


def test_count_includes_each_row_once_across_base_merged_and_compacted_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parquet_table, "MERGED_RUNS", (2,))
    base_path = str(tmp_path / "base")
    edge_case_rows = [(None, None, None), *[(1, "twice", None)] * 2]
    make_df(NOTES_SPEC.ddl, edge_case_rows).write.partitionBy("text").parquet(base_path)
    table = Warehouse(
        spark, str(tmp_path / "store"), {"notes": base_path}
    ).parquet_table(NOTES_SPEC)
    original_conf = spark.conf.getAll
    for n in range(4, 9):
        table.append(make_notes_df((n, "a")))
        if n == 7:
            table.compact(lambda df, path: df.write.parquet(path))
        assert table.count() == table.read().count() == n
    assert spark.conf.getAll == original_conf


def test_replaced_rows_are_not_counted(warehouse):
    table = warehouse.parquet_table(REVISABLE_NOTES_SPEC)
    for text in ("old", "revised"):
        table.upsert(make_notes_df((1, text)))
    assert table.count() == 1


def test_write_timestamp_is_utc(table):
    table.append(make_notes_df((1, "a")))
    written_at = table.read().first().written_at.replace(tzinfo=timezone.utc)
    assert abs(datetime.now(timezone.utc) - written_at) < timedelta(minutes=5)


def test_sql_relation_reflects_later_appends(spark, table):
    relation = table.sql_relation()
    table.append(make_notes_df((1, "a")))
    assert collect_sorted_rows(spark.sql(f"SELECT id, text FROM {relation}")) == [
        (1, "a")
    ]


def test_null_in_required_column_fails_entire_write(table):
    with pytest.raises(PySparkException, match="notes.text must not be null"):
        table.append(make_notes_df((1, "a"), (2, None)))
    assert collect_sorted_rows(table.read()) == []


def test_empty_batch_leaves_no_files(warehouse):
    table = warehouse.parquet_table(NOTES_SPEC)
    table.insert_absent(make_notes_df())
    assert list_files(table.path) == []


def test_base_dataset_is_read_but_never_modified(spark, tmp_path):
    base_path = tmp_path / "base"
    make_df(NOTES_SPEC.ddl, [(1, "base", parse_timestamp("2020-01-01"))]).write.parquet(
        str(base_path)
    )
    original_files = list_files(base_path)
    table = Warehouse(
        spark, str(tmp_path / "store"), {"notes": str(base_path)}
    ).parquet_table(REVISABLE_NOTES_SPEC)
    assert table.insert_absent(make_notes_df((1, "ignored"), (2, "added"))) == 1
    table.upsert(make_notes_df((1, "revised")))
    assert collect_sorted_rows(table.read(), "id", "text") == [
        (1, "revised"),
        (2, "added"),
    ]
    assert collect_sorted_rows(
        table.lookup(Probe.of(make_notes_df((1, "")), ["id"])), "text"
    ) == [("revised",)]
    assert list_files(base_path) == original_files


def test_upsert_requires_revisable_table(warehouse):
    with pytest.raises(ValueError, match="cannot be replaced"):
        warehouse.parquet_table(NOTES_SPEC).upsert(make_notes_df((1, "a")))


def test_concurrent_appends_lose_no_rows(warehouse):
    batches = [make_notes_df((n, "a")) for n in range(11)]
    with ThreadPoolExecutor(len(batches)) as pool:
        list(
            pool.map(
                lambda batch_df: warehouse.table(NOTES_SPEC).append(batch_df), batches
            )
        )
    table = warehouse.parquet_table(NOTES_SPEC)
    assert table.last_commit() == len(batches)
    assert collect_sorted_rows(table.read(), "id") == [
        (n,) for n in range(len(batches))
    ]


def test_commit_conflict_retries_with_next_commit_number(warehouse, monkeypatch):
    original_rename = Folder._rename

    def rename_after_concurrent_commit(folder, source, target):
        monkeypatch.undo()
        warehouse.table(NOTES_SPEC).append(make_notes_df((1, "faster")))
        return original_rename(folder, source, target)

    monkeypatch.setattr(Folder, "_rename", rename_after_concurrent_commit)
    table = warehouse.parquet_table(NOTES_SPEC)
    table.append(make_notes_df((2, "slower")))
    assert collect_sorted_rows(table.read_with_commit(), "commit", "text") == [
        (1, "faster"),
        (2, "slower"),
    ]


def test_compacted_table_reads_only_snapshot_and_later_commits(warehouse):
    table = warehouse.parquet_table(REVISABLE_NOTES_SPEC)
    table.append(make_notes_df((1, "old"), (2, "old")))
    table.upsert(make_notes_df((1, "revised")))

    def rewrite_with_concurrent_upsert(df, path):
        table.upsert(make_notes_df((2, "written meanwhile")))
        df.write.parquet(path)

    table.compact(rewrite_with_concurrent_upsert)
    assert collect_sorted_rows(table.read(), "id", "text") == [
        (1, "revised"),
        (2, "written meanwhile"),
    ]
    input_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert input_dirs == {"000000002", "commit=000000003"}


def test_commits_can_be_expired_after_compaction(warehouse):
    table = warehouse.parquet_table(NOTES_SPEC)
    for n in (1, 2):
        table.append(make_notes_df((n, "a")))
    table.compact(lambda df, path: df.write.parquet(path))
    shutil.rmtree(Path(table.path, "commit=000000001"))
    assert table.insert_absent(make_notes_df((1, "again"), (3, "a"))) == 1
    assert collect_sorted_rows(table.read_with_commit(), "id", "commit") == [
        (1, 2),
        (2, 2),
        (3, 3),
    ]


def test_lookup_file_count_stays_bounded_as_commits_accumulate(warehouse, monkeypatch):
    monkeypatch.setattr(parquet_table, "MERGED_RUNS", (27, 9, 3))
    table = warehouse.parquet_table(NOTES_SPEC)
    file_counts = []
    for n in range(1, 29):
        table.append(make_notes_df((n, "a")).coalesce(1))
        file_counts.append(len(table.keys().inputFiles()))
    assert (max(file_counts), file_counts[-2:]) == (6, [1, 2])
    assert table.insert_absent(make_notes_df((5, "again"), (28, "again"))) == 0
    for commit in (0, 10):
        rows_after_commit = collect_sorted_rows(
            table.written_after(commit), "id", "commit"
        )
        assert rows_after_commit == [(n, n) for n in range(commit + 1, 29)]


def test_unmerged_commit_range_is_read_from_individual_commits(warehouse, monkeypatch):
    table = warehouse.parquet_table(REVISABLE_NOTES_SPEC)
    for n in range(1, 5):
        monkeypatch.setattr(parquet_table, "MERGED_RUNS", () if n == 2 else (4, 2))
        table.upsert(make_notes_df((0, str(n)), (n, "a")))
        expected = [(0, str(n)), *[(key, "a") for key in range(1, n + 1)]]
        assert collect_sorted_rows(table.read(), "id", "text") == expected


def test_jdbc_read_is_partitioned_by_key_range(warehouse, tmp_path):
    options = {
        "url": f"jdbc:derby:memory:{tmp_path.name};create=true",
        "splitAt": "2,10",
    }
    table = replace(warehouse, databases={NOTES_SPEC.name: options}).table(NOTES_SPEC)
    table.append(make_notes_df(*[(n, "a") for n in (1, 2, 9, 10)]))
    partition_assignments = collect_sorted_rows(
        table.read().select("id", spark_partition_id())
    )
    assert partition_assignments == [(1, 0), (2, 1), (9, 1), (10, 2)]


def test_csv_export_sorts_rows_and_overwrites_existing_file(spark, tmp_path):
    export_dir = tmp_path / "new" / "exports"
    schema = "time timestamp_ntz, users int"
    rows = [
        (parse_timestamp("2025-03-09 02:30:00.25"), None),
        (parse_timestamp("2025-01-01"), 3),
    ]
    expected_lines = [
        "time,users",
        "2025-01-01 00:00:00,3",
        "2025-03-09 02:30:00.250000,",
    ]

    assert (
        write_csv_file(make_df(schema, rows), ["time"], str(export_dir), "a.csv") == 2
    )
    assert (export_dir / "a.csv").read_text().splitlines() == expected_lines
    assert collect_sorted_rows(read_lines(spark, str(export_dir / "a.csv"))) == list(
        enumerate(expected_lines, 1)
    )

    assert write_csv_file(make_df(schema, []), ["time"], str(export_dir), "a.csv") == 0
    assert collect_sorted_rows(read_lines(spark, str(export_dir / "a.csv"))) == [
        (1, expected_lines[0])
    ]
    assert [file.name for file in export_dir.glob("[!.]*")] == ["a.csv"]


def test_failed_export_preserves_existing_file(tmp_path):
    write_csv_file(make_notes_df((1, "kept")), ["id"], str(tmp_path), "a.csv")
    failing_df = make_notes_df((2, "lost")).filter(raise_error("made to fail").isNull())
    with pytest.raises(PySparkException, match="made to fail"):
        write_csv_file(failing_df, ["id"], str(tmp_path), "a.csv")
    assert (tmp_path / "a.csv").read_text() == "id,text\n1,kept\n"


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = scratch.materialize(make_notes_df((1, "a"))).inputFiles()
    assert files and all(
        spark.conf.get(scratch.CHECKPOINT_DIR_CONF) in file for file in files
    )


def test_checkpoint_dir_is_required_on_cluster():
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR_CONF):
        scratch.get_checkpoint_dir(session)
