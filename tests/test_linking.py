"""Tests for login linking, using synthetic login changes and similar pairs that must not match."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, md5, median, unix_timestamp, when

from growthflow.functions.events import is_bot, is_placeholder
from growthflow.models.linking import LinkRule, growth_with_linked_logins, link_logins
from growthflow.operators import joins
from growthflow.operators.growth import growth_summary
from growthflow.schemas import EVENTS
from growthflow.sources.folder import read_table
from tests.support.rows import (
    make_monthly_events_df,
    parse_timestamp,
    make_event,
    make_events_df,
    collect_sorted_rows,
)

START = parse_timestamp("2024-01-01")


def make_daily_events(login, days, repos, hour=9):
    """Build one event per day and repository for the given login."""
    timestamps = [START + timedelta(days=day, hours=hour) for day in days]
    return [make_event(login, ts, repo=repo) for ts in timestamps for repo in repos]


def test_links_synthetic_login_changes_with_high_precision_and_recall():
    rng, rows, expected = Random(11), [], set()
    for user in range(300):
        repos = ["everyone's", *map(str, rng.sample(range(150), 3))]
        hour = rng.randrange(24)
        first_day = rng.randrange(400)
        days = sorted(rng.sample(range(first_day, first_day + 120), 30))
        logins = [f"old{user}"] * 15 + [f"{'old' if user % 10 else 'new'}{user}"] * 15
        for login, day in zip(logins, days):
            rows += make_daily_events(
                login, [day], rng.choices(repos, k=2), hour + rng.gauss(0, 1.5)
            )
        if logins[0] != logins[-1]:
            expected.add((logins[0], logins[-1]))

    actual = set(
        collect_sorted_rows(
            link_logins(make_events_df(*rows)), "old_login", "new_login"
        )
    )
    assert len(actual & expected) >= 0.9 * len(expected)
    assert len(actual & expected) >= 0.9 * len(actual)


def test_link_requires_sequential_activity_and_sufficient_evidence():
    old_days = range(10)
    short_gap_days = range(20, 30)
    long_gap_days = range(200, 210)
    noise_rows = [
        row
        for n in range(500)
        for row in make_daily_events(f"passer-by{n}", [5], ["big", "huge"])
    ]
    cases = {
        "linked": (short_gap_days, ["a", "b"], 9),
        "overlapping": (range(9, 19), ["c", "d"], 9),
        "much later": (long_gap_days, ["e", "f"], 9),
        "other hours": (short_gap_days, ["g", "h"], 21),
        "popular places": (short_gap_days, ["big", "huge"], 9),
        "[bot]": (short_gap_days, ["i", "j"], 9),
    }
    rows = []
    for name, (days, repos, hour) in cases.items():
        rows += make_daily_events(f"old {name}", old_days, repos) + make_daily_events(
            f"new {name}", days, repos, hour
        )

    links_df = link_logins(make_events_df(*noise_rows, *rows))
    assert collect_sorted_rows(
        links_df, "old_login", "new_login", "evidence", "repo_overlap"
    ) == [("old linked", "new linked", "habits", 1.0)]


@pytest.mark.parametrize(("folder", "one_in"), [("sample", 1), ("large", 5)])
def test_relinks_high_volume_logins_split_at_median_event_time(
    spark, folders, folder, one_in
):
    events = read_table(spark, folders[folder], EVENTS)
    login = col("actor_login")
    event_time = unix_timestamp("event_created_at")
    sampled_df = events.filter(
        ~is_bot() & ~is_placeholder() & (crc32(login) % one_in == 0)
    )
    login_stats_df = sampled_df.groupBy(login).agg(
        count("*").alias("events"), median(event_time).alias("cut")
    )
    cutoffs_df = login_stats_df.filter("events >= 30")
    renamed_login = when(event_time > col("cut"), md5(login)).otherwise(login)
    split_df = events.join(cutoffs_df, "actor_login", "left").withColumn(
        "actor_login", renamed_login
    )

    expected = set(collect_sorted_rows(cutoffs_df.select(login, md5(login))))
    actual = set(collect_sorted_rows(link_logins(split_df), "old_login", "new_login"))
    assert len(actual & expected) >= 0.65 * len(expected)
    assert len(actual & expected) >= 0.85 * len(actual)


def test_linking_is_robust_to_unrelated_logins():
    repos = [f"repo{n}" for n in range(12)]
    rows = make_daily_events("old", [0], repos + repos[:4]) + make_daily_events(
        "new", [9], repos + repos[8:]
    )
    rows += make_daily_events("passer-by", [5], repos, hour=21)
    noise_rows = [
        row
        for n in range(3000)
        for row in make_daily_events(f"stranger{n}", [n % 9], [str(n)])
    ]
    links = collect_sorted_rows(link_logins(make_events_df(*rows)))
    assert [row[:2] for row in links] == [("old", "new")]
    links_with_noise_df = link_logins(make_events_df(*rows, *noise_rows))
    assert collect_sorted_rows(links_with_noise_df, "score") == [
        pytest.approx(links[0][-2:-1])
    ]


def test_links_logins_that_share_only_popular_repos():
    repos = ["big", "huge"]
    noise_rows = [
        row
        for n in range(499)
        for row in make_daily_events(f"passer-by{n}", [5], repos)
    ]
    rows = make_daily_events("old", range(30), repos) + make_daily_events(
        "new", range(30, 60), repos
    )
    actual = collect_sorted_rows(
        link_logins(make_events_df(*noise_rows, *rows)),
        "old_login",
        "new_login",
        "score",
    )
    assert actual == [("old", "new", pytest.approx(3.92, abs=0.01))]


@pytest.mark.parametrize(
    ("max_sharing", "limit"), [(1, joins.BROADCAST_LIMIT_BYTES), (40, 0)]
)
def test_candidate_pruning_matches_exhaustive_comparison(
    monkeypatch, max_sharing, limit
):
    rng, rows = Random(5), make_daily_events("cy", [0], ["0"]) + make_daily_events(
        "CY", [90], ["0"]
    )
    for user in range(150):
        repos = list(map(str, rng.sample(range(20), rng.randint(1, 4))))
        hour, day = rng.randrange(24), rng.randrange(200)
        for login in (f"old{user}", f"new{user}"):
            for day in range(day, day + rng.randint(2, 15)):
                rows += make_daily_events(
                    login, [day], rng.choices(repos, k=2), hour + rng.gauss(0, 1)
                )
            day += rng.choice([0, 1, 5, 30, 89])

    def collect_links(rule):
        links_df = link_logins(make_events_df(*rows), rule).withColumn(
            "score", F.round("score", 6)
        )
        return collect_sorted_rows(
            links_df, "old_login", "new_login", "evidence", "score"
        )

    expected = collect_links(LinkRule(max_sharing=len(rows)))
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    assert (
        len(expected) > 50
        and collect_links(LinkRule(max_sharing=max_sharing)) == expected
    )


def test_spelling_match_requires_shared_repo_and_short_activity_gap():
    rows = make_daily_events("ann", [0], ["a"]) + make_daily_events("ANN", [9], ["b"])
    rows += make_daily_events("bob", [0], ["c"]) + make_daily_events("BOB", [91], ["c"])
    rows += make_daily_events("cy", [0], ["d"]) + make_daily_events("CY", [90], ["d"])
    assert collect_sorted_rows(
        link_logins(make_events_df(*rows)), "old_login", "evidence"
    ) == [("cy", "spelling")]


def test_spelling_variants_resolve_to_current_login_and_count_as_one_user():
    variants = {
        "jos\u00e9": "2024-01",
        "JOS\u00c9 ": "2024-02",
        "jose\u0301": "2024-03",
    }
    events = make_monthly_events_df(**variants, jose="2024-04")
    links_df = link_logins(events)
    first, second, third = variants
    assert collect_sorted_rows(links_df, "old_login", "new_login", "current_login") == [
        (second, third, third),
        (first, second, third),
    ]
    resolved_df = make_monthly_events_df(one="2024-01 2024-02 2024-03", other="2024-04")
    assert collect_sorted_rows(
        growth_with_linked_logins(events, links_df)
    ) == collect_sorted_rows(growth_summary(resolved_df))
