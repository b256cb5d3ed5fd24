"""Tests of audit and report ties and boundary conditions against hand-computed results."""

import pytest

from growthflow.plans import catalog
from tests.support.rows import (
    DEFAULT_REPO,
    parse_timestamp,
    element,
    make_event,
    make_message,
    parse_month,
    make_poll,
    collect_sorted_rows,
    write_data_folder,
)

JANUARY, FEBRUARY, MARCH = (parse_month(f"2024-0{n}") for n in (1, 2, 3))
# Intentionally invalid JSON.
MALFORMED_MESSAGE = b"{"


def parse_time_of_day(time):
    return parse_timestamp(f"2025-01-01 {time}")


def make_message_log(*entries):
    """Build a message log from (arrival time, value) pairs."""
    return [
        (offset, parse_time_of_day(time), value)
        for offset, (time, value) in enumerate(entries)
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        return collect_sorted_rows(
            catalog()[name](spark, write_data_folder(tmp_path, **tables))
        )

    return run_query


def test_poll_health(run):
    responses = [
        ([], 200),
        ("[{", 200),
        (None, 200),
        (None, 304),
        ("[]", 403),
        (None, None),
    ]
    polls = [
        make_poll(n, *response, time=parse_time_of_day("12:59:59"))
        for n, response in enumerate(responses, 5)
    ]
    assert run(
        "poll_health",
        api_polls=[*polls, make_poll(1, None, None, time=parse_time_of_day("13:00"))],
    ) == [
        (parse_time_of_day("12:00"), 6, 1, 1, 2, 1, 1, 5),
        (parse_time_of_day("13:00"), 1, 0, 0, 0, 0, 1, None),
    ]


def test_feed_gaps(run):
    polls = [
        make_poll(9, [element("a")], time=parse_time_of_day("11:00")),
        make_poll(1, [{"id": "a"}, element("b")], time=parse_time_of_day("12:00")),
        make_poll(2, [], time=parse_time_of_day("12:00")),
        make_poll(3, [element("c")], status=500, time=parse_time_of_day("12:00")),
        make_poll(
            4,
            [element("c"), element("c"), element("B")],
            time=parse_time_of_day("12:00"),
        ),
        make_poll(5, [element("z")], repo="org/other", time=parse_time_of_day("13:00")),
    ]
    assert run("feed_gaps", api_polls=polls) == [
        (4, DEFAULT_REPO, 1, parse_time_of_day("12:00"), parse_time_of_day("12:00"), 2)
    ]


def test_feed_redirects(run):
    redirected = element("1", repo="Org/lib")
    polls = [
        make_poll(
            1,
            [redirected, redirected, element("2"), element(None, repo="no/id")],
            time=parse_time_of_day("12:00"),
        ),
        make_poll(
            2,
            [redirected, element("3", repo="Org/lib", actor=None)],
            time=parse_time_of_day("13:00"),
        ),
    ]
    expected = [
        (
            DEFAULT_REPO,
            "Org/lib",
            2,
            parse_time_of_day("12:00"),
            parse_time_of_day("13:00"),
        )
    ]
    assert run("feed_redirects", api_polls=polls) == expected


def test_unpublished_feed_events(run):
    early_elements = [
        *map(element, ("stored", "sent", "lost", "lost")),
        element("unusable", actor=None),
    ]
    actual = run(
        "unpublished_feed_events",
        api_polls=[
            make_poll(1, early_elements, time=parse_time_of_day("11:59:59")),
            make_poll(
                2, [element("lost"), element("tied")], time=parse_time_of_day("12:00")
            ),
        ],
        event_messages=make_message_log(
            ("11:00", make_message("sent")), ("12:00", make_message("lost", "soon"))
        ),
        raw_events=[make_event("ann", "2024-01-01", event_id="stored")],
    )
    assert actual == [
        ("lost", parse_time_of_day("11:59:59"), 2, "lost"),
        ("tied", parse_time_of_day("12:00"), 1, "pending"),
    ]


def test_duplicate_deliveries(run):
    values = [
        make_message("1"),
        make_message("1", "2025-01-01T13:00:00+01:00"),
        make_message("2"),
    ]
    values += [make_message("3"), make_message("3", "soon")]
    actual = run(
        "duplicate_deliveries",
        event_messages=make_message_log(*[("12:00", value) for value in values]),
        raw_events=[make_event("Ann", parse_time_of_day("12:00"), event_id="2")],
    )
    assert actual == [("1", 2, 0, 1, False, 1), ("2", 1, 2, 2, True, 2)]


def test_ingest_batch_counts(run):
    log = make_message_log(
        ("12:00:30", make_message("1")),
        ("12:00:29.999999", make_message("1")),
        ("12:00:00", MALFORMED_MESSAGE),
        ("12:00:59", make_message("stored")),
        ("12:02:00", make_message("2")),
    )
    stored_events = [make_event("ann", "2024-01-01", event_id="stored")]
    assert run("ingest_batch_counts", event_messages=log, raw_events=stored_events) == [
        (parse_time_of_day("12:00:00"), 2, 1, 0, 1, 2),
        (parse_time_of_day("12:00:30"), 2, 0, 2, 0, 2),
        (parse_time_of_day("12:02:00"), 1, 0, 0, 1, 3),
    ]


def test_message_is_late_once_watermark_reaches_window_end(run):
    times = [("13:00:00", "12:20:00"), ("13:00:29", "09:00:00")]
    times += [
        ("13:00:30", "12:09:59"),
        ("13:00:30", "12:10:00"),
        ("13:00:30", "12:20:00"),
    ]
    log = make_message_log(
        *[
            (arrival_time, make_message("1", f"2025-01-01T{event_time}Z"))
            for arrival_time, event_time in times
        ]
    )
    assert run("late_messages", event_messages=log) == [
        (
            2,
            "1",
            "ann",
            parse_time_of_day("12:09:59"),
            parse_time_of_day("12:00"),
            parse_time_of_day("12:10"),
        )
    ]
    assert run("watermark_delay_tradeoff", event_messages=log) == [
        (0, 5, 2, 0.4, 2),
        (10, 5, 1, 0.2, 1),
        *[(delay, 5, 0, 0.0, 0) for delay in (60, 360, 1440)],
    ]


def test_ingest_outages(run):
    start = parse_timestamp("2024-01-31 22:00")
    end = parse_timestamp("2024-02-01 02:00")
    delayed = [
        ("ann", "2024-01-31 23:59:59"),
        ("ann", "2024-02-01"),
        ("bob", "2024-02-01 01:49:59"),
    ]
    on_time = [("cy", "2024-02-01 01:50"), ("cy", start)]
    events = [
        make_event(login, time, ingested=end) for login, time in delayed + on_time
    ]
    events += [make_event("dee", start), make_event("dee", "2024-02-09")]
    assert run("ingest_outages", raw_events=events) == [(start, end, 3, 2, 1)]


def test_onlooker_conversion(run):
    push_times = {
        "just": "2024-01-31",
        "late": "2024-01-31 00:00:01",
        "tied": "2024-01-01",
    }
    events = [
        make_event(login, "2024-01-01", "WatchEvent")
        for login in (*push_times, "never", "x[bot]")
    ]
    events += [make_event(login, time) for login, time in push_times.items()]
    assert run("onlooker_conversion", raw_events=events) == [(JANUARY, 3, 2, 1, 2 / 3)]


def test_history_parity_check(run):
    history = [("ann", "2024-01-01"), ("ann", "2024-1-9"), ("ann", "2024-03-01")]
    history += [("x[bot]", "2023-01-01"), ("bob", "2024-02-30")]
    live_events = [make_event("cy", "2024-03-31")]
    actual = run("history_parity_check", history_rows=history, raw_events=live_events)
    assert actual == [
        (JANUARY, 1, 1, 1, 1, 0, 0, True),
        (FEBRUARY, 0, 0, 0, 0, 1, 1, True),
        (MARCH, 1, 2, 0, 1, 0, 0, False),
    ]


def test_retention_is_null_not_zero_for_latest_month(run):
    events = [make_event("ann", "2024-01-05"), make_event("bob", "2024-01-05")]
    events += [make_event("ann", "2024-02-05"), make_event("cy", "2024-02-05")]
    assert run("newcomer_entry_retention", raw_events=events) == [
        (JANUARY, "PushEvent", 2, 1, 1, 0.5),
        (FEBRUARY, "PushEvent", 1, None, None, None),
    ]
    assert run("active_days_curve", raw_events=events) == [
        (JANUARY, 1, 2, 1.0, 1),
        (FEBRUARY, 1, 2, 1.0, None),
    ]


def test_each_rule_ends_at_its_own_last_active_month(run):
    events = [
        make_event("ann", "2024-01-05"),
        make_event("bob", "2024-02-05", "WatchEvent"),
    ]
    by_rule = run("growth_rule_sensitivity", raw_events=events)
    standard_rows = [row[1:] for row in by_rule if row[0] == "standard"]
    assert standard_rows == run("monthly_growth_summary", raw_events=events)
    assert [row for row in by_rule if row[1] == FEBRUARY] == [
        ("any_event_type", FEBRUARY, 1, 0, 0, 1, 1, 1.0)
    ]


def test_repo_rename_is_not_counted_as_contributor_churn(run):
    actual = run(
        "repo_contributor_flows",
        raw_events=[
            make_event("ann", "2024-01-05", repo="old"),
            make_event("ann", "2024-02-05", repo="new"),
        ],
        repo_renames=[("old", "new", parse_timestamp("2024-02-01"))],
    )
    assert actual == [("new", JANUARY, 1, 0, 0, 0, 0)]
