"""Small synthetic input tables made up mostly of edge cases.

The data is skewed: one login and one repository each account for a third of the events, and one
message for a third of the log. Timestamps cluster around month and window boundaries and fall in
New York's daylight saving gaps and overlaps. Three months in the middle have no events.
"""

import hashlib
import json
from datetime import datetime, timedelta
from random import Random

from growthflow.functions.events import CONTRIBUTION_TYPES, PASSIVE_TYPES
from tests.support.rows import (
    parse_timestamp,
    element,
    make_event,
    make_message,
    make_poll,
)

EDGE_CASE_LOGINS = (
    *(
        "",
        " ",
        "ann",
        "Ann",
        " ann",
        "ann ",
        "caf\u00e9",
        "cafe\u0301",
        "\uff5e",
        "\U0001f600",
    ),
    *('a,"b"', "back\\slash", "two\nlines", "#hash", "100%s", "null", "x" * 250),
    *("ci[bot]", "x[BOT]", "[Bot]y", "robot", "x(bot)", "[b]ot"),
)
_LOGINS = (*EDGE_CASE_LOGINS, *(f"user{n}" for n in range(120)))
_EVENT_TYPES = (*CONTRIBUTION_TYPES * 2, *PASSIVE_TYPES, "pushevent", " PushEvent", "")
_REPOS = (
    "org/lib",
    "Org/lib",
    "org/lib ",
    "",
    "old/app",
    "mid/app",
    "new/app",
    "loop/a",
    "loop/b",
)
_BASE_TIMESTAMPS = (
    *(
        "2023-11-01",
        "2023-12-11",
        "2024-01-01",
        "2024-03-01",
        "2024-03-10 02:30",
        "2024-07-15",
    ),
    *(
        "2024-09-01",
        "2024-11-03 01:30",
        "2024-12-30",
        "2025-01-01",
        "2025-01-29",
        "2025-02-26",
    ),
    *(
        "2025-03-09 02:30",
        "2025-03-10 02:40",
        "2025-06-11",
        "2025-08-01",
        "2025-08-30 04:40",
    ),
)
_LIVE_BASE_TIMESTAMPS = (
    "2025-08-30 04:40",
    "2025-08-31 12:00",
    "2025-09-01",
    "2025-09-02 12:00",
)
_TIME_OFFSETS_SECONDS = (
    -1200,
    -600,
    -1,
    -0.000001,
    0,
    0,
    1,
    30,
    599,
    600,
    600.000001,
    1200,
    1801,
    4000,
)
_LAGS_SECONDS = (-5, 0, 0.5, 20, 20, 45, 600, 600.000001, 86_400, 86_401, 70 * 86_400)

MALFORMED_MESSAGES = (
    *(None, b"", b" ", b"null", b"7", b'"text"', b"{}", b"not json", b"\xff\xfe\x00"),
    make_message("cut")[:-9],
    make_message("trailing") + b" x",
    make_message("twice") + b"," + make_message("twice"),
    b"[" + make_message("array") + b"]",
    make_message("quotes").replace(b'"', b"'"),
    make_message("upper").replace(b"event_type", b"EVENT_TYPE"),
    make_message(None, "2025-08-31T12:00:00Z"),
    make_message("nobody", "2025-08-31T03:00:00Z", actor_login=None),
    *(
        make_message("when", timestamp)
        for timestamp in (None, "", "soon", "2025-02-30T00:00:00Z")
    ),
)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Return rows keyed by table name, deterministically for a given seed."""
    rng = Random(seed)
    history_rows = _generate_history(rng)
    return {
        "raw_events": _generate_live_events(rng)
        + _generate_placeholders(history_rows[:25]),
        "event_messages": _generate_messages(rng),
        "api_polls": _generate_polls(rng),
        "history_rows": history_rows,
        "stored_windows": _generate_windows(rng),
        "repo_renames": _generate_renames(),
    }


def _sample_skewed(rng: Random, values: tuple) -> str:
    return values[-1] if rng.random() < 1 / 3 else rng.choice(values)


def _sample_timestamp_near(rng: Random, base_timestamps: tuple[str, ...]) -> datetime:
    return parse_timestamp(rng.choice(base_timestamps)) + timedelta(
        seconds=rng.choice(_TIME_OFFSETS_SECONDS)
    )


def _generate_live_events(rng: Random) -> list[tuple]:
    rows = []
    for event_id in ("BF_upper", "bfx", *map(str, range(900))):
        event_time = _sample_timestamp_near(rng, _BASE_TIMESTAMPS)
        ingested_at = event_time + timedelta(seconds=rng.choice(_LAGS_SECONDS))
        login = _sample_skewed(rng, _LOGINS)
        repo = _sample_skewed(rng, _REPOS)
        rows.append(
            make_event(
                login, event_time, rng.choice(_EVENT_TYPES), repo, event_id, ingested_at
            )
        )
    return rows


def _generate_history(rng: Random) -> list[tuple]:
    dates = (
        "2023-06-01",
        "2023-6-1",
        "2023-07-01",
        "2023-07-17",
        "2023-10-01",
        "2023-11-01",
    )
    invalid_dates = (
        None,
        "",
        "2023-07",
        "2023-02-30",
        " 2023-07-01",
        "2023-07-01\n",
        "0000-01-01",
    )
    valid_rows = [(login, rng.choice(dates)) for login in _LOGINS[:60] * 3]
    invalid_date_rows = [
        ("ann", date_str)
        for date_str in (*invalid_dates, "2023-07-01 00:00", "\uff12023-07-01")
    ]
    missing_user_rows = [
        (None, "2023-07-01"),
        ("", None),
        (None, None),
        ("user_id", "activity_month"),
    ]
    return valid_rows + invalid_date_rows + missing_user_rows * 2


def _generate_placeholders(history_rows: list[tuple]) -> list[tuple]:
    rows = []
    for login, date_str in history_rows:
        digest = hashlib.sha1(f"backfill-{login}-{date_str}".encode()).hexdigest()
        event_time = datetime(*map(int, date_str.split("-")))
        rows.append(
            make_event(
                login, event_time, event_id=f"bf_{digest[:16]}", ingested="2025-08-02"
            )
        )
    return rows


def _format_timestamp_randomly(rng: Random, timestamp: datetime) -> str:
    representations = (
        f"{timestamp.isoformat()}Z",
        str(timestamp),
        f"{(timestamp + timedelta(hours=5, minutes=30)).isoformat()}+05:30",
        f"{(timestamp - timedelta(minutes=45)).isoformat()}-00:45",
    )
    return rng.choice(representations)


def _generate_messages(rng: Random) -> list[tuple]:
    records = [
        (_sample_timestamp_near(rng, _LIVE_BASE_TIMESTAMPS), value)
        for value in MALFORMED_MESSAGES * 2
    ]
    extreme_timestamps = (
        "1970-01-01T00:00:00Z",
        "1969-12-31T23:59:59Z",
        "0001-01-02T00:00:00Z",
    )
    records += [
        (
            parse_timestamp(_LIVE_BASE_TIMESTAMPS[0]),
            make_message(t, t, event_type="WatchEvent"),
        )
        for t in extreme_timestamps
    ]
    duplicate_message = make_message("looping", "2025-08-31T12:00:00Z")
    records += [
        (_sample_timestamp_near(rng, _LIVE_BASE_TIMESTAMPS), duplicate_message)
        for _ in range(250)
    ]
    for _ in range(500):
        appended_at = _sample_timestamp_near(rng, _LIVE_BASE_TIMESTAMPS)
        event_time = appended_at - timedelta(seconds=rng.choice(_LAGS_SECONDS))
        event_id = rng.randrange(850, 1250)
        value = make_message(
            rng.choice((event_id, str(event_id))),
            _format_timestamp_randomly(rng, event_time),
            event_type=rng.choice(_EVENT_TYPES),
            actor_login=_sample_skewed(rng, (*_LOGINS[:40], "newcomer", "busy")),
            repo_name=_sample_skewed(rng, _REPOS),
            extra={"event_id": "inner", "list": [1, {"deep": None}]},
        )
        records.append((appended_at, value))
    records.sort(key=lambda record: record[0] + timedelta(seconds=rng.randrange(40)))
    return [(3 * index, *record) for index, record in enumerate(records)]


def _generate_polls(rng: Random) -> list[tuple]:
    valid_body = json.dumps([element("only-in-broken-pages")])
    edge_case_bodies = (
        None,
        "",
        "[]",
        "[null]",
        valid_body[:-1],
        valid_body[1:-1],
        f"{valid_body}]",
        "<html>",
    )
    responses = [(200, body) for body in edge_case_bodies] + [
        (s, valid_body) for s in (304, 403, 500, None)
    ]
    for start in range(1200, 1320, 2):
        page = [
            element(rng.choice((n, str(n))), rng.choice(_LOGINS), rng.choice(_REPOS))
            for n in rng.choices(range(start // 30 * 30, start // 30 * 30 + 12), k=5)
        ]
        invalid_elements = (
            None,
            element(None),
            element(str(start), actor=None),
            {"id": str(start)},
        )
        page.insert(rng.randrange(5), rng.choice(invalid_elements))
        page.append(element(f"undated{start % 5}", created_at="soon"))
        responses.append((200, page[: start % 9]))
    rng.shuffle(responses)
    poll_times = ("2025-09-02 12:00", "2025-09-02 13:00")
    return [
        make_poll(
            2 * index,
            body,
            status,
            _sample_skewed(rng, _REPOS[:3]),
            _sample_timestamp_near(rng, poll_times),
        )
        for index, (status, body) in enumerate(responses)
    ]


def _generate_windows(rng: Random) -> list[tuple]:
    window_duration = timedelta(minutes=10)
    latest_start = parse_timestamp("2025-08-30 04:40")
    starts = [latest_start - n * window_duration for n in (0, 1, 2, 5, 143, 144, 145)]
    bounds = [
        (start, start + window_duration)
        for start in (*starts, parse_timestamp("2025-03-09 02:30"))
    ]
    bounds.append((latest_start, latest_start + 2 * window_duration))
    return [
        (
            *b,
            rng.randrange(9),
            rng.randrange(9),
            _sample_timestamp_near(rng, _BASE_TIMESTAMPS),
        )
        for b in bounds
    ]


def _generate_renames() -> list[tuple]:
    first_ts = parse_timestamp("2024-01-01")
    second_ts = parse_timestamp("2024-03-10 02:30")
    third_ts = parse_timestamp("2024-03-10 03:10")
    chain = [
        (f"chain/{n}", f"chain/{n + 1}", first_ts + timedelta(days=n))
        for n in range(11)
    ]
    return [
        *chain,
        *[("old/app", "mid/app", first_ts)] * 2,
        ("mid/app", "new/app", third_ts),
        ("mid/app", "earlier/app", second_ts),
        ("new/app", "same-time/app", third_ts),
        ("loop/a", "loop/b", first_ts),
        ("loop/b", "loop/a", second_ts),
        ("Org/lib", "\U0001f600", first_ts),
        ("Org/lib", "\uff5e", first_ts),
        ("org/lib", "org/lib", first_ts),
        ("org/lib", None, first_ts),
        (None, "org/lib", first_ts),
        ("org/lib", "undated/lib", None),
    ]
