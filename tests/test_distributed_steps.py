"""Test operators that avoid processing a whole group in one task against naive implementations."""

import math
import operator
from datetime import timedelta
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from growthflow.operators import joins, keys, series, windows
from growthflow.operators.bursts import bursts
from growthflow.operators.percentiles import exact_percentiles
from growthflow.operators.renames import resolve_current_names
from growthflow.schemas import RENAMES
from tests.support.rows import (
    parse_timestamp,
    make_event,
    make_events_df,
    make_df,
    sort_rows,
    collect_sorted_rows,
)

NOON = parse_timestamp("2025-01-01 12:00")


@pytest.fixture(params=[joins.BROADCAST_LIMIT_BYTES, 0], ids=["broadcast", "shuffle"])
def limit(request, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", request.param)
    return request.param


@pytest.mark.usefixtures("limit")
@pytest.mark.parametrize("keep_unmatched", [False, True])
def test_skewed_join_returns_each_match_once(keep_unmatched):
    rows = list(enumerate([7] * 900 + [None] * 50 + list(range(1500))))
    lookup_rows = [(key, -key) for key in range(1, 1500, 2)] + [(7, 0)]
    left_df = make_df("id int, key int", rows)
    lookup_df = make_df("key int, entry int", lookup_rows)
    joined_df = joins.join_lookup(left_df, lookup_df, ["key"], ["id"], keep_unmatched)
    assert collect_sorted_rows(joined_df) == sort_rows(
        (key, row_id, entry)
        for row_id, key in rows
        for entry in [e for k, e in lookup_rows if k == key] or [None] * keep_unmatched
    )


@pytest.mark.parametrize("measure", [keys.Probe.of, keys.Probe.materializing])
def test_key_lookups_match_with_and_without_broadcast(measure, limit):
    stored_df = make_df(
        "id string", zip(["", "10", "5", "9", "a", "\uff5e", "\U0001f600"])
    )
    batch_df = make_df("id string", zip(["10", "10", "9 ", "A", "\U0001f600"]))
    probe = measure(batch_df, ["id"])
    assert probe.is_small == bool(limit)
    assert collect_sorted_rows(probe.hits(stored_df)) == [("10",), ("\U0001f600",)]
    assert collect_sorted_rows(probe.misses(stored_df)) == [("9 ",), ("A",)]


def test_key_lookup_matches_timestamp_in_dst_gap():
    timestamps_df = make_df(
        "time timestamp_ntz", [(parse_timestamp("2025-03-09 02:30:00.000001"),)]
    )
    assert collect_sorted_rows(
        keys.Probe.of(timestamps_df, ["time"]).hits(timestamps_df)
    ) == collect_sorted_rows(timestamps_df)


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_exclusive_scan_is_independent_of_block_size(block_size):
    rng, expected = Random(1), []
    for group in "ab":
        positions = sorted(rng.sample(range(200), 50))
        values = [rng.randrange(-5, 10) for _ in positions]
        expected += zip(group * 50, positions, values, [None, *accumulate(values)])
    input_df = make_df("name string, position int, value int", expected)
    block_id = floor(col("position") / block_size)
    result_df = series.with_exclusive_scan(
        input_df, col("value"), F.sum, operator.add, ["position"], block_id, by=["name"]
    )
    assert collect_sorted_rows(result_df) == expected


def test_calendar_gaps_are_zero_filled_and_inactive_ends_are_trimmed():
    calendar_df = make_df("period int, count int", [(-3, 0), (-1, 4), (2, 5), (3, 0)])
    filled_df = series.fill_gaps(series.trim_calendar(calendar_df, "count"))
    assert collect_sorted_rows(filled_df) == [(-1, 4), (0, 0), (1, 0), (2, 5)]


def test_exact_percentiles_match_nearest_rank_method():
    rng = Random(2)
    groups = {
        "one": [-7],
        "equal": [2**20] * 40,
        "close": [rng.randrange(2**20 - 9, 2**20 + 9) for _ in range(200)],
        "wide": [rng.choice((-1, 1)) * rng.getrandbits(n % 62 + 1) for n in range(999)],
    }
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    input_df = make_df(
        "name string, value bigint", [(g, v) for g in groups for v in groups[g]]
    )
    assert collect_sorted_rows(
        exact_percentiles(input_df, "name", "value", percentiles)
    ) == sort_rows(
        (
            name,
            *[
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in percentiles.values()
            ],
        )
        for name, values in groups.items()
    )


@pytest.mark.usefixtures("limit")
def test_rename_resolution_matches_sequential_traversal():
    rng = Random(4)
    chained_renames = [(f"c{n}", f"c{n + 1}", NOON + timedelta(n)) for n in range(150)]
    random_renames = [
        (*map(str, rng.sample(range(40), 2)), NOON + timedelta(rng.randrange(9)))
        for _ in range(60)
    ]
    latest_renames = {}
    for old_name, new_name, renamed_at in sorted(
        chained_renames + random_renames, key=lambda row: (NOON - row[2], row[1])
    ):
        latest_renames.setdefault(old_name, (new_name, renamed_at))

    def resolve_name(name):
        hops, renamed_at = 0, None
        while name in latest_renames and (
            renamed_at is None or latest_renames[name][1] > renamed_at
        ):
            (name, renamed_at), hops = latest_renames[name], hops + 1
        return name, hops, renamed_at

    names = {name for row in chained_renames + random_renames for name in row[:2]}
    resolved_df = resolve_current_names(
        make_df(RENAMES.ddl, chained_renames + random_renames)
    )
    assert collect_sorted_rows(resolved_df) == sort_rows(
        (name, *resolve_name(name)) for name in names
    )


def test_gap_of_exactly_ten_minutes_continues_burst_across_midnight():
    start = parse_timestamp("2025-01-01 23:45")
    offsets_by_user = {
        "bob": (0, 600),
        "ann": (1200, 1200),
        "ci[bot]": (1500,),
        "cy": (1800.000001, 1801),
    }
    events_df = make_events_df(
        *[
            make_event(user, start + timedelta(0, seconds))
            for user in offsets_by_user
            for seconds in offsets_by_user[user]
        ]
    )
    assert collect_sorted_rows(bursts(events_df).drop("repo_name")) == [
        (start, start + timedelta(minutes=20), 4, 2, "ann", 2)
    ]


@pytest.mark.parametrize("block_slots", [3, 512])
@pytest.mark.parametrize("pause_seconds", [600, 7_000, 100_000])
def test_bursts_match_sequential_sessionization(
    monkeypatch, pause_seconds, block_slots
):
    monkeypatch.setattr("growthflow.operators.bursts._BLOCK_SLOTS", block_slots)
    rng = Random(6)
    max_gap = timedelta(seconds=pause_seconds)
    gaps = [max_gap * rng.choice((0, 0.3, 1, 1, 1, 1.01, 2)) for _ in range(900)] + [
        max_gap
    ] * 400
    timestamps = list(accumulate(gaps, initial=NOON))
    sessions = []
    for ts in timestamps:
        if not sessions or ts - sessions[-1][-1] > max_gap:
            sessions.append([])
        sessions[-1].append(ts)
    bursts_df = bursts(
        make_events_df(*[make_event("ann", ts) for ts in timestamps]), pause_seconds
    )
    expected = [
        (session[0], session[-1], len(session))
        for session in sessions
        if len(session) >= 3
    ]
    assert (
        collect_sorted_rows(bursts_df, "burst_start", "burst_end", "events") == expected
    )


@pytest.mark.parametrize(("volume", "is_spike"), [(8, False), (9, True)])
def test_spike_must_exceed_mean_plus_three_standard_deviations(volume, is_spike):
    # Four events in every other window give a mean of 2 and a standard deviation of 2.
    baseline_timestamps = [NOON + timedelta(minutes=20 * n) for n in range(72)] * 4
    timestamps = baseline_timestamps + [NOON + timedelta(days=1)] * volume
    spikes = collect_sorted_rows(
        windows.detect_spikes(
            make_events_df(*[make_event("ann", ts) for ts in timestamps])
        )
    )
    assert spikes == [(timestamps[-1], volume, 1, 2.0, 2.0)] * is_spike
