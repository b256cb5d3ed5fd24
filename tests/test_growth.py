"""Tests for growth accounting against hand-computed cases and a set-based reference."""

from datetime import date, timedelta
from random import Random

import pytest
from pyspark.errors import PySparkException

from growthflow.functions.periods import DAY
from growthflow.jobs import views
from growthflow.operators import (
    contributors,
    dashboard,
    growth,
    growth_trends,
    retention,
)
from growthflow.operators.breakdowns import repo_flows
from growthflow.operators.engagement import concentration, volume_summary
from growthflow.operators.renames import growth_across_renames
from growthflow.operators.transitions import backtest, projection
from growthflow.schemas import EVENTS, RENAMES
from growthflow.sinks.warehouse import Warehouse
from growthflow.sources.folder import read_table
from tests.support.rows import (
    make_monthly_events_df,
    parse_timestamp,
    make_event,
    make_events_df,
    make_df,
    collect_sorted_rows,
)

JAN, FEB, MAR, APR, MAY = (date(2024, month, 1) for month in range(1, 6))

# No user has a status in April, and March has only churn.
EXPECTED_SUMMARY = [
    (JAN, 1, 0, 0, 0, 1, None),
    (FEB, 1, 1, 0, 0, 2, None),
    (MAR, 0, 0, 0, 2, 0, 0.0),
    (MAY, 1, 0, 1, 0, 2, None),
]


@pytest.fixture
def events():
    ignored_df = make_events_df(
        make_event("ci[BOT]", "2023-01-01"),
        make_event("eve", "2024-09-01", "WatchEvent"),
    )
    return make_monthly_events_df(
        ann="2024-01 2024-02 2024-02 2024-05", bob="2024-02", dee="2024-05"
    ).union(ignored_df)


@pytest.fixture
def active_days():
    """Random active days per user, as offsets from January 1."""
    rng = Random(5)
    counts = (1, 3, 40) * 8
    return {
        f"user{n}": set(rng.sample(range(120), count)) for n, count in enumerate(counts)
    }


def make_daily_events_df(active_days):
    return make_events_df(
        *[
            make_event(u, JAN + timedelta(d))
            for u in active_days
            for d in active_days[u]
        ]
    )


def compute_expected_rolling_summary(active_days, window_days):
    """Yield the expected trailing-window growth summary for each day, using set operations."""

    def get_active_users(start, end):
        return {
            u for u, days in active_days.items() if any(start <= d <= end for d in days)
        }

    all_days = set.union(*active_days.values())
    for day in range(min(all_days), max(all_days) + 1):
        current = get_active_users(day - window_days + 1, day)
        previous = get_active_users(day - 2 * window_days + 1, day - window_days)
        seen = get_active_users(0, day - window_days)
        statuses = (
            current - seen,
            current & previous,
            (current & seen) - previous,
            previous - current,
            current,
        )
        quick_ratio = (
            len(current - previous) / len(previous - current)
            if previous - current
            else None
        )
        yield (JAN + timedelta(day), *map(len, statuses), quick_ratio)


def test_monthly_summary(events):
    assert collect_sorted_rows(growth.growth_summary(events)) == EXPECTED_SUMMARY


def test_status_rows_end_at_latest_month(events):
    assert collect_sorted_rows(growth.growth_statuses(events)) == [
        ("ann", JAN, "new", None),
        ("ann", FEB, "retained", JAN),
        ("ann", MAR, "churned", FEB),
        ("ann", MAY, "resurrected", FEB),
        ("bob", FEB, "new", None),
        ("bob", MAR, "churned", FEB),
        ("dee", MAY, "new", None),
    ]


def test_views_cover_every_user_and_month(spark, events):
    events.createOrReplaceTempView("some_events")
    views.define_views(spark, "some_events")
    statuses = {
        "ann": ["new", "retained", "churned", None, "resurrected"],
        "bob": [None, "new", "churned", None, None],
        "dee": [None, None, None, None, "new"],
    }
    assert collect_sorted_rows(spark.table(views.CLASSIFICATION_VIEW)) == [
        (user, month, int(status in growth.ACTIVE_STATUSES), status)
        for user in statuses
        for month, status in zip((JAN, FEB, MAR, APR, MAY), statuses[user])
    ]
    assert spark.table(views.SUMMARY_VIEW).collect() == EXPECTED_SUMMARY


def test_views_reflect_writes_from_another_session(spark, warehouse, events):
    views.define_views(spark, warehouse.table(EVENTS).sql_relation())
    assert collect_sorted_rows(spark.table(views.SUMMARY_VIEW)) == []

    other_session = spark.newSession()
    Warehouse(other_session, warehouse.root).table(EVENTS).append(
        other_session.createDataFrame(events.toArrow(), EVENTS.ddl)
    )
    assert collect_sorted_rows(spark.table(views.SUMMARY_VIEW)) == EXPECTED_SUMMARY


def test_daily_summary_matches_reference(active_days):
    expected = [
        row for row in compute_expected_rolling_summary(active_days, 1) if any(row[1:5])
    ]
    assert (
        collect_sorted_rows(
            growth.growth_summary(make_daily_events_df(active_days), DAY)
        )
        == expected
    )


@pytest.mark.parametrize("span", [1, 7, 28])
def test_rolling_summary_matches_reference(active_days, span):
    actual_df = growth_trends.rolling_summary(make_daily_events_df(active_days), span)
    assert collect_sorted_rows(actual_df) == list(
        compute_expected_rolling_summary(active_days, span)
    )


def test_month_to_date_counts_earlier_months_in_full():
    events = make_events_df(
        make_event("ann", "2024-01-31"),
        make_event("ann", "2024-02-05 23:59:59"),
        make_event("bob", "2024-01-01"),
        make_event("bob", "2024-02-06"),
    )
    assert collect_sorted_rows(growth_trends.month_to_date(events, day=5)) == [
        (JAN, 1, 1, 0, 0, 0),
        (FEB, 1, 0, 1, 0, 1),
    ]


def test_late_event_restates_its_month_and_next_month():
    events = make_events_df(
        make_event("ann", JAN, ingested=MAR), make_event("ann", FEB)
    )
    assert collect_sorted_rows(growth_trends.restatements(events)) == [
        (JAN, 0, 1, 0, 1, 0, 0, True),
        (FEB, 1, 1, 1, 0, 0, 0, True),
    ]


@pytest.mark.parametrize("falsified", ["gained_users", "dormant_users"])
def test_unbalanced_ledger_fails_validation(events, falsified):
    ledger_df = growth_trends.contributor_ledger(events)
    unbalanced_df = growth_trends.validate_balances(
        ledger_df.withColumn(falsified, ledger_df[falsified] + 1)
    )
    with pytest.raises(PySparkException, match="does not balance in 2024-01-01"):
        unbalanced_df.count()


def test_repo_rename_does_not_cause_churn():
    events = make_events_df(
        make_event("ann", JAN, repo="old"), make_event("ann", FEB, repo="new")
    )
    renames_df = make_df(RENAMES.ddl, [("old", "new", parse_timestamp("2024-01-20"))])
    assert collect_sorted_rows(growth_across_renames(events, renames_df)) == [
        ("new", JAN, 1, 0, 0, 0, 1, None),
        ("new", FEB, 0, 1, 0, 0, 1, None),
    ]
    raw_churn_df = growth.growth_summary(events, by=["repo_name"]).filter(
        "churned_users > 0"
    )
    assert collect_sorted_rows(raw_churn_df, "repo_name", "activity_month") == [
        ("old", FEB)
    ]


def test_censored_spells_do_not_count_as_churn(events):
    assert collect_sorted_rows(retention.first_spell_curve(events)) == [
        (1, 2, 1, 0.5),
        (2, 1, 1, 0.0),
    ]


def test_reactivation_rates_exclude_censored_absences(events):
    assert collect_sorted_rows(retention.comeback_rates(events)) == [
        (1, 0, 0, 2, 0.0),
        (2, 1, 0, 2, 0.5),
        (3, 0, 1, 0, None),
    ]


def test_top_churned_ranks_by_recent_volume(events):
    assert collect_sorted_rows(contributors.top_churned(events, places=1)) == [
        (MAR, 1, "ann", 3, MAY)
    ]


def test_volume_summary_decomposes_change_by_cause():
    events = make_monthly_events_df(
        more="2024-01 2024-02 2024-02 2024-02",
        less="2024-01 2024-01 2024-02",
        gone="2024-01",
    )
    assert collect_sorted_rows(volume_summary(events))[1] == (
        FEB,
        4,
        0,
        0,
        2,
        2,
        1,
        1,
        1.0,
    )


def test_concentration_counts_min_contributors_for_half_of_volume():
    volumes = {"ann": 3, "bob": 2, "cy": 2, "dee": 2, "eve": 1}
    events = make_monthly_events_df(
        **{user: "2024-01 " * volume for user, volume in volumes.items()}
    )
    assert collect_sorted_rows(concentration(events).drop("repo_name")) == [
        (JAN, 10, 5, 2, 0.3)
    ]


def test_projection_churns_all_users_without_observed_transitions():
    projected_df = projection(
        make_monthly_events_df(ann="2024-01"), months_ahead=2, base_months=4
    )
    assert collect_sorted_rows(projected_df) == [
        (1, FEB, 0.25, 0.0, 0.0, 1.0, 0.0, 0.25),
        (2, MAR, 0.25, 0.0, 0.0, 0.25, 1.0, 0.25),
    ]


def test_backtest_projects_only_from_events_before_holdout(spark, folders):
    events = read_table(spark, folders["odd"], EVENTS)
    active_users = dict(
        collect_sorted_rows(
            growth_trends.contributor_ledger(events), "activity_month", "closing_users"
        )
    )
    origin, *holdout_months = sorted(active_users)[-7:]
    train_df = events.filter(events.event_created_at.cast("date") < holdout_months[0])
    projected = collect_sorted_rows(
        projection(train_df, months_ahead=6), "activity_month", "active_users"
    )

    def build_expected_row(month, predicted):
        actual = active_users[month]
        errors = [
            (n - actual) / actual if actual else None
            for n in (predicted, active_users[origin])
        ]
        return pytest.approx((month, predicted, active_users[origin], actual, *errors))

    assert collect_sorted_rows(backtest(events).drop("months_ahead")) == [
        build_expected_row(*row) for row in projected
    ]


def test_switching_repos_does_not_count_as_overall_churn():
    activity = [
        ("ann", JAN, "a"),
        ("ann", FEB, "b"),
        ("bob", JAN, "a"),
        ("bob", MAR, "b"),
    ]
    events = make_events_df(
        *[make_event(user, day, repo=repo) for user, day, repo in activity]
    )
    assert collect_sorted_rows(repo_flows(events)) == [
        ("a", JAN, 2, 0, 0, 0, 0),
        ("a", FEB, 0, 0, 0, 1, 1),
        ("b", FEB, 0, 1, 0, 0, 0),
        ("b", MAR, 0, 0, 1, 0, 1),
    ]


def test_crossing_detection_skips_break_even_and_null_ratios():
    ratios = [None, 2.0, 1.0, None, 0.5, 1.0, 0.0, 1.5]
    rows = [(date(2024, month, 1), ratio) for month, ratio in enumerate(ratios, 1)]
    summary_df = make_df("activity_month date, quick_ratio double", rows)
    crossings_df = dashboard.ratio_trend(summary_df).filter("crossed")
    assert collect_sorted_rows(crossings_df, "quick_ratio", "direction") == [
        (0.5, "shrinking"),
        (1.5, "growing"),
    ]
