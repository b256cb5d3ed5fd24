"""Tests for column expressions, using Python's calendar, hashing and JSON as the reference."""

import json
from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql.functions import bit_count, col, lit, struct

from growthflow.functions import events, periods, times
from growthflow.functions.sketches import bitmask_agg, approx_distinct_logins
from growthflow.functions.strict_json import parse_strict
from tests.support.rows import parse_timestamp, make_df, make_message


def evaluate(expression, schema, inputs):
    """Evaluate a column expression and return a dict mapping each input to its result."""
    return dict(make_df(schema, zip(inputs)).select("*", expression).collect())


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_sql_mode(request, spark):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_is_bot_matches_only_literal_marker():
    bots = ["ci[bot]", "x[BOT]", "[Bot]y", "a[bOt]b", "two\n[bot]"]
    non_bots = [
        "",
        "bot",
        "robot",
        "x-bot",
        "x(bot)",
        "[b]ot",
        "[bot",
        "t",
        "\uff3bbot\uff3d",
    ]
    actual = evaluate(events.is_bot(), "actor_login string", bots + non_bots)
    assert [login for login, is_bot in actual.items() if is_bot] == bots


def test_contribution_types_require_exact_match():
    other_types = [
        "pushevent",
        " PushEvent",
        "",
        "WatchEvent",
        "PullRequestReviewCommentEvent",
    ]
    expected = list(events.CONTRIBUTION_TYPES)
    actual = evaluate(
        events.is_contribution_type(), "event_type string", expected + other_types
    )
    assert [
        event_type for event_type, is_match in actual.items() if is_match
    ] == expected


def test_placeholder_ids_are_stable():
    actual = evaluate(
        events.placeholder_id(lit("alice"), col("m")), "m string", ["2024-01-01"]
    )
    assert actual == {"2024-01-01": "bf_831e3724e6a09ef9"}


@pytest.mark.usefixtures("either_sql_mode")
def test_event_times_are_parsed_as_utc():
    expected = {
        "2025-08-30T00:00:04Z": parse_timestamp("2025-08-30 00:00:04"),
        "2025-08-30 00:00:04": parse_timestamp("2025-08-30 00:00:04"),
        "2025-03-09T02:30:00Z": parse_timestamp("2025-03-09 02:30"),
        "2025-01-01T00:00:00+05:30": parse_timestamp("2024-12-31 18:30"),
        "2024-02-29T23:59:59.5-00:45": parse_timestamp("2024-03-01 00:44:59.5"),
        "2025-01-01T00:00:00.123456789012Z": parse_timestamp(
            "2025-01-01 00:00:00.123456"
        ),
        "1969-12-31T23:59:59Z": parse_timestamp("1969-12-31 23:59:59"),
    }
    invalid = [
        *(None, "", "now", "epoch", "2025", "2025-08-30", "12:00:00", "1756512004"),
        *("2025-02-29T00:00:00Z", "2025-13-01T00:00:00Z", "2025-08-30T24:00:00Z"),
        *("2025-08-30T00:60:00Z", "0000-01-01T00:00:00Z", "2025-08-30T00:00:00+25:00"),
        *(" 2025-08-30T00:00:04Z", "2025-08-30T00:00:04Z\n"),
    ]
    expected |= dict.fromkeys(invalid)
    assert (
        evaluate(times.parse_event_time(col("text")), "text string", expected)
        == expected
    )


@pytest.mark.usefixtures("either_sql_mode")
def test_parse_date_accepts_unpadded_and_rejects_malformed_dates():
    expected = {
        "2023-1-1": date(2023, 1, 1),
        "2024-02-29": date(2024, 2, 29),
        "0001-1-1": date.min,
    }
    invalid = [
        "2023-01",
        "2023-02-29",
        "23-01-01",
        " 2023-01-01",
        "2023-01-01T",
        "0000-01-01",
    ]
    expected |= dict.fromkeys([None, "", *invalid])
    assert evaluate(times.parse_date(col("text")), "text string", expected) == expected


def test_time_arithmetic_ignores_daylight_saving():
    boundaries = ("2025-03-09 02:00", "2025-11-02 01:00", "1970-01-01", "2025-01-01")
    timestamps = [
        parse_timestamp(b) + timedelta(seconds=s)
        for b in boundaries
        for s in (-1e-6, 0, 599.5, 1800)
    ]
    time_col = col("time")
    expression = struct(
        times.floor_time(time_col, 600),
        times.to_timestamp_ntz(times.to_timestamp_ltz(time_col)),
    )
    for ts, (floored, round_trip) in evaluate(
        expression, "time timestamp_ntz", timestamps
    ).items():
        assert floored == ts - (ts - datetime.min) % timedelta(minutes=10)
        assert round_trip == ts


def test_format_timestamp_uses_zero_or_six_fractional_digits():
    timestamps = [
        parse_timestamp(f"2025-03-09 02:30:{seconds}")
        for seconds in ("00", "00.12", "00.000001")
    ]
    actual = evaluate(
        times.format_timestamp(col("time")), "time timestamp_ntz", timestamps
    )
    assert actual == {ts: str(ts) for ts in timestamps}


@pytest.mark.parametrize(
    ("grain", "first_day"),
    [
        (periods.DAY, lambda day: day),
        (periods.WEEK, lambda day: day - timedelta(days=day.weekday())),
        (periods.MONTH, lambda day: day.replace(day=1)),
        (periods.YEAR, lambda day: day.replace(month=1, day=1)),
    ],
    ids=["day", "week", "month", "year"],
)
def test_periods_are_numbered_without_gaps(grain, first_day):
    days = [date(1967, 12, 1) + timedelta(days=n) for n in range(1600)]
    periods_df = make_df("day date", zip(days)).withColumn("period", grain.of("day"))
    rows = periods_df.select("day", "period", grain.label()).collect()
    assert [row[2] for row in rows] == [first_day(day) for day in days]
    for previous, current in zip(rows, rows[1:]):
        assert current.period - previous.period == (current[2] != previous[2])


def test_strict_json_matches_python_parser():
    rng = Random(3)
    valid_json = make_message("7", extra={"list": [1.5, None, "a\\b"]}).decode()
    # Fuzz with every truncation, plus single-character deletions, insertions and substitutions.
    payloads = {valid_json[:n] for n in range(len(valid_json))} | {
        valid_json[n:] for n in range(len(valid_json))
    }
    for _ in range(4000):
        pos = rng.randrange(len(valid_json) + 1)
        char = rng.choice(["", *"{}[]\",:'\\ \n\t0x/"])
        payloads.add(valid_json[:pos] + char + valid_json[pos + rng.randrange(2) :])

    def parse_with_python(payload):
        try:
            value = json.loads(payload)
        except ValueError:
            return None
        return (value.get("actor_login"),) if isinstance(value, dict) else None

    parsed = parse_strict(col("text"), "struct<actor_login: string>")
    assert evaluate(parsed, "text string", payloads) == {
        p: parse_with_python(p) for p in payloads
    }


def test_strict_json_rejects_closing_bracket_injection():
    payloads = [
        '{"a": "1"}], "more": [2',
        '{"a": "1"}], "closed": true}',
        '], "values": [{"a": "1"}',
    ]
    suffixes = [
        ",null]} junk",
        ',{"a": "1"}]} junk',
        ',null], "more": [1',
        '], "values": [null, {}',
    ]
    payloads += [
        value + suffix
        for value in ('{"a": "1"}', '[{"a": "1"}]')
        for suffix in suffixes
    ]
    for data_type in ("struct<a: string>", "array<struct<a: string>>", "array<string>"):
        actual = evaluate(parse_strict(col("text"), data_type), "text string", payloads)
        assert actual == dict.fromkeys(payloads)


def test_approx_distinct_logins_counts_empty_string_but_not_null():
    logins_df = make_df("actor_login string", zip(["", None, "ann", "ann", "Ann"]))
    assert logins_df.agg(approx_distinct_logins()).first()[0] == 3


def test_bitmask_agg_sets_one_bit_per_distinct_value():
    numbers_df = make_df("n int", zip([0, 31, 31, 63, None]))
    assert numbers_df.agg(bit_count(bitmask_agg(col("n")))).first()[0] == 3
