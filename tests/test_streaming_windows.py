"""Tests of streaming windows and sessions: output timing, counts and state eviction."""

from dataclasses import replace
from datetime import timedelta

import pytest

from growthflow.schemas import WINDOW_KEY, WINDOWS
from growthflow.streaming import windows
from growthflow.streaming.sessions import SESSIONS, start_sessions
from tests.support.rows import parse_timestamp, make_message, collect_sorted_rows
from tests.support.streams import count_state_rows

NOON = parse_timestamp("2025-01-01 12:00")
STALE_OFFSET_MINUTES = -100_000


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


def make_message_at_minute(minutes, login="ann", **fields):
    """Build a message whose event time is the given number of minutes after noon."""
    return make_message(
        f"{login} at {minutes}",
        str(minutes_after_noon(minutes)),
        actor_login=login,
        **fields,
    )


@pytest.mark.parametrize(
    ("start", "spec"),
    [
        (windows.start_window_activity, WINDOWS),
        (windows.start_exact_activity, windows.EXACT_WINDOWS),
        (windows.start_repo_activity, windows.REPO_WINDOWS),
    ],
    ids=["estimated", "exact", "per repository"],
)
def test_open_windows_and_watermark_survive_crash(log, context, warehouse, start, spec):
    def read_written_windows():
        return collect_sorted_rows(
            warehouse.table(spec).read().drop("window_end", "repo_name", "computed_at")
        )

    log.add(
        make_message_at_minute(STALE_OFFSET_MINUTES),
        make_message_at_minute(0),
        make_message_at_minute(9, "bob"),
        make_message_at_minute(21),
        make_message_at_minute(30),
    )
    log.crash(start, context, spec.name)
    closed_before_crash = [
        (minutes_after_noon(STALE_OFFSET_MINUTES), 1, 1),
        (minutes_after_noon(0), 2, 2),
    ]
    assert read_written_windows() == closed_before_crash

    # The watermark also closed the window starting at minute 10, even though it was empty.
    log.add(
        make_message_at_minute(5, "late"),
        make_message_at_minute(15, "late"),
        make_message_at_minute(22),
        make_message_at_minute(23, "bob"),
        make_message_at_minute(49),
    )
    query = log.run(start, context)
    assert read_written_windows() == [
        *closed_before_crash,
        (minutes_after_noon(20), 3, 2),
    ]
    assert count_state_rows(query) == 2


def test_windows_count_every_message_with_valid_timestamp(
    log, context, warehouse, reports
):
    counted_messages = [
        make_message_at_minute(1),
        make_message_at_minute(1),
        make_message_at_minute(2, "ci[bot]"),
        make_message_at_minute(3, ""),
        make_message_at_minute(4, None),
    ]
    log.add(
        *counted_messages, make_message("undated", "soon"), make_message_at_minute(20)
    )
    log.run(windows.start_window_activity, context)
    assert collect_sorted_rows(warehouse.table(WINDOWS).read().drop(WINDOWS.stamp)) == [
        (minutes_after_noon(0), minutes_after_noon(10), 5, 3)
    ]
    assert reports.written(WINDOWS.name) == [0, 1]


def test_max_ahead_seconds_prevents_future_event_from_closing_windows(
    log, context, warehouse
):
    log.add_rows(
        [
            (0, minutes_after_noon(0), make_message_at_minute(0)),
            (1, minutes_after_noon(0), make_message_at_minute(-STALE_OFFSET_MINUTES)),
        ]
    )
    log.add_rows([(2, minutes_after_noon(1), make_message_at_minute(1))])
    log.add_rows(
        [
            (3, minutes_after_noon(2), make_message_at_minute(2)),
            (4, minutes_after_noon(11), make_message_at_minute(11)),
        ]
    )
    strict_context = replace(context, lateness_seconds=60, max_ahead_seconds=300)
    log.run(windows.start_window_activity, strict_context)
    assert collect_sorted_rows(
        warehouse.table(WINDOWS).read(), "window_start", "total_events"
    ) == [(NOON, 3)]


def test_repository_windows_count_each_human_contribution_once(log, context, warehouse):
    log.add(
        make_message_at_minute(1),
        make_message_at_minute(2, repo_name="other"),
        make_message_at_minute(3, "ci[bot]"),
        make_message_at_minute(4, event_type="Other"),
    )
    log.add(
        make_message_at_minute(1), make_message_at_minute(5), make_message_at_minute(20)
    )
    log.run(windows.start_repo_activity, context)
    actual_df = warehouse.table(windows.REPO_WINDOWS).read().drop(*WINDOW_KEY)
    assert collect_sorted_rows(actual_df) == [("org/lib", 2, 1), ("other", 1, 1)]


def test_late_message_updates_only_open_sliding_windows(log, context, warehouse):
    log.add(make_message_at_minute(0), make_message_at_minute(15))
    log.run(windows.start_sliding_activity, context)
    log.add(make_message_at_minute(0, "late"), make_message_at_minute(20))
    log.run(windows.start_sliding_activity, context)
    actual_df = warehouse.table(windows.SLIDING_WINDOWS).read()
    assert collect_sorted_rows(actual_df, "window_end", "total_events") == [
        (minutes_after_noon(end), 1 if end <= 5 else 2) for end in range(1, 11)
    ]


def test_sessions_merge_across_batches_and_are_written_once(log, context, warehouse):
    log.add(
        make_message_at_minute(0),
        make_message_at_minute(18),
        make_message_at_minute(1, "alone"),
        make_message_at_minute(1, "ci[bot]"),
        make_message_at_minute(2, "ci[bot]"),
    )
    log.run(start_sessions, context)
    log.add(
        make_message_at_minute(10),
        make_message_at_minute(18),
        make_message_at_minute(90, "still busy"),
    )
    log.crash(start_sessions, context, SESSIONS.name)
    query = log.run(start_sessions, context)

    assert collect_sorted_rows(warehouse.table(SESSIONS).read()) == [
        ("ann", minutes_after_noon(0), minutes_after_noon(28), 3)
    ]
    assert count_state_rows(query) == 1
