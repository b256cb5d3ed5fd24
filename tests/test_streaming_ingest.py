"""Tests of publishing, ingestion and deduplication across micro-batches, crashes and restarts."""

import json
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from growthflow.jobs.compaction import compact_by_key
from growthflow.jobs.quarantine import BAD_FEED_ITEMS, BAD_MESSAGES
from growthflow.operators.feed import WHOLE_PAGE_POSITION
from growthflow.plans.ingestion import stream_dedup_events
from growthflow.schemas import EVENT_FIELDS, EVENTS, POLLS, WINDOWS
from growthflow.streaming.dedup import (
    deduplicate_within_batches,
    read_unique_events,
    start_dedup,
)
from growthflow.streaming.ingest import start_ingest
from growthflow.streaming.processor import run_processor
from growthflow.streaming.publisher import PUBLISHED, start_publisher
from growthflow.streaming.runtime import StreamContext
from growthflow.streaming.sessions import start_sessions
from growthflow.streaming.windows import start_exact_activity, start_repo_activity
from tests.support.comparisons import collect_sql_rows
from tests.support.rows import (
    element,
    make_df,
    make_message,
    make_poll,
    collect_sorted_rows,
)
from tests.support.streams import (
    ParquetStreamSource,
    uses_rocksdb_state_store,
    count_state_rows,
)

# Intentionally invalid JSON.
MALFORMED_MESSAGE = b'{"event_id": '


def test_each_event_is_published_once_and_in_order(
    tmp_path, context, warehouse, reports
):
    polls = ParquetStreamSource(tmp_path / "polls", POLLS)
    polls.add_rows(
        [
            make_poll(2, [element("c"), element("a", "later")]),
            make_poll(1, [element("a"), None]),
        ]
    )
    polls.add_rows([make_poll(3, None, status=304), make_poll(4, "[{")])
    polls.add_rows([make_poll(5, [element("c", "later"), element("b")])])

    polls.crash(start_publisher, context, PUBLISHED.name)
    compact_by_key(warehouse, PUBLISHED)
    polls.run(start_publisher, context)

    published = collect_sorted_rows(
        warehouse.table(PUBLISHED).read(), "msg_offset", "value"
    )
    expected = [make_message(event_id, "2025-09-02T12:00:00Z") for event_id in "acb"]
    assert [json.loads(value) for _, value in published] == list(
        map(json.loads, expected)
    )
    assert len(dict(published)) == 3
    assert reports.written(PUBLISHED.name) == [2, 0, 0, 1]
    assert collect_sorted_rows(
        warehouse.table(BAD_FEED_ITEMS).read().drop("content")
    ) == [
        (1, 1, "unusable_element"),
        (4, WHOLE_PAGE_POSITION, "broken_page"),
    ]


def test_first_valid_message_is_stored_regardless_of_lateness(
    log, context, warehouse, reports
):
    log.add(
        make_message("1", actor_login="first"),
        MALFORMED_MESSAGE,
        make_message("1"),
        make_message("2", "soon"),
    )
    log.add(
        make_message("1"), make_message("2"), make_message("3", "2019-01-01T00:00:00Z")
    )
    log.run(start_ingest, context)

    stored_events = collect_sorted_rows(
        warehouse.table(EVENTS).read(), "event_id", "actor_login"
    )
    assert stored_events == [("1", "first"), ("2", "ann"), ("3", "ann")]
    assert reports[EVENTS.name] == [
        {"batch": 0, "written": 1},
        {"batch": 1, "written": 2},
    ]
    counts_by_reason = {"empty": 0, "not_object": 1, "missing_field": 0, "bad_time": 1}
    assert reports[BAD_MESSAGES.name][0] == {**counts_by_reason, "written": 2}


def test_batches_without_new_events_write_nothing(log, context, warehouse, reports):
    log.add(make_message("1"))
    log.add()
    log.add(make_message("1"))
    log.run(start_ingest, context)
    assert reports.written(EVENTS.name) == [1, 0, 0]
    assert len(list(Path(warehouse.path(EVENTS.name)).iterdir())) == 1


@pytest.mark.parametrize("stage", [BAD_MESSAGES.name, EVENTS.name])
def test_crash_after_either_write_causes_no_data_loss_or_duplicates(
    log, context, warehouse, reports, stage
):
    log.add(make_message("1"))
    log.run(start_ingest, context)
    log.add(make_message("2"), MALFORMED_MESSAGE)
    log.crash(start_ingest, context, stage)
    log.add(make_message("3"), make_message("2"))
    log.run(start_ingest, context)

    assert collect_sorted_rows(warehouse.table(EVENTS).read(), "event_id") == [
        ("1",),
        ("2",),
        ("3",),
    ]
    assert collect_sorted_rows(
        warehouse.table(BAD_MESSAGES).read(), "msg_offset", "value"
    ) == [(2, MALFORMED_MESSAGE)]
    assert [metrics["batch"] for metrics in reports[EVENTS.name]].count(0) == 1


@pytest.mark.parametrize("failing", [EVENTS.name, WINDOWS.name])
def test_processor_stops_and_raises_when_either_sink_fails(
    spark, log, warehouse, failing
):
    def failing_report(stage, metrics):
        if stage == failing:
            raise RuntimeError(f"{stage} is made to fail")

    log.add(make_message("1"))
    with pytest.raises(StreamingQueryException, match=f"{failing} is made to fail"):
        run_processor(
            log.stream(),
            StreamContext(warehouse, trigger_seconds=1, report=failing_report),
        )
    assert spark.streams.active == []


def test_deduplication_state_survives_restart_and_expires_after_horizon(
    log, context, warehouse
):
    start = partial(start_dedup, horizon_seconds=3600)
    log.add(
        make_message("1", "soon"),
        make_message("1"),
        make_message("1"),
        make_message("2"),
    )
    log.run(start, context)
    log.add(make_message("1", "2025-01-01T12:30:00Z"))
    log.add(make_message("3", "2025-01-02T12:00:00Z"), appended="2025-01-02 12:00")
    query = log.run(start, context)

    assert collect_sorted_rows(read_unique_events(warehouse), "event_id") == [
        ("1",),
        ("2",),
        ("3",),
    ]
    assert count_state_rows(query) == 1


@pytest.mark.parametrize("folder", ["sample", "odd"])
def test_deduplication_keeps_one_intact_message_per_id(spark, folders, folder):
    valid_rows = collect_sql_rows(
        folders[folder],
        "valid_messages",
        f"SELECT {', '.join(EVENT_FIELDS)} FROM valid_messages",
    )
    deduplicated_rows = collect_sorted_rows(stream_dedup_events(spark, folders[folder]))
    assert [row[0] for row in deduplicated_rows] == sorted(
        {row[0] for row in valid_rows}
    )
    assert set(deduplicated_rows) <= set(valid_rows)


def test_deduplication_loses_no_events_with_future_or_late_timestamps(
    log, context, warehouse
):
    log.add(make_message("1"), make_message("2", "2030-01-01T00:00:00Z"))
    log.add(make_message("3"), make_message("1"))
    log.add(
        make_message("4", "2024-03-01T00:00:00Z"), make_message("5"), make_message("2")
    )
    log.add(make_message("4", "2024-03-01T00:00:00Z"))
    log.run(start_dedup, context)
    assert collect_sorted_rows(read_unique_events(warehouse), "event_id") == list(
        zip("12345")
    )


@pytest.mark.parametrize(
    "start", [start_dedup, start_sessions, start_exact_activity, start_repo_activity]
)
def test_queries_with_large_state_use_rocksdb(log, context, start):
    log.add(make_message("1"))
    assert uses_rocksdb_state_store(log.run(start, context))


def test_hot_key_is_deduplicated_before_shuffle():
    skewed_df = make_df(
        "id string, copy int", [("same", n) for n in range(5000)] + [("other", 0)]
    )
    deduplicated_df = deduplicate_within_batches(skewed_df.coalesce(1), ["id"])
    assert collect_sorted_rows(deduplicated_df) == [("other", 0), ("same", 0)]
