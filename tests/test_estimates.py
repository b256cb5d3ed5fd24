"""Tests that approximate results stay within their error bounds of the exact counts."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit, pmod, when

from growthflow.operators import estimates as sketching
from growthflow.operators.growth import growth_summary
from growthflow.operators.windows import estimate_errors
from growthflow.plans import estimates, live, windows
from tests.support.comparisons import assert_estimates_close, collect_sql_rows
from tests.support.rows import collect_sorted_rows

LIVE_TOLERANCE = {"share": 0.25, "at_least": 3}
SKETCH_TOLERANCE = {"share": 0.05, "at_least": 2}


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, folders):
    return folders[request.param]


@pytest.fixture
def crowd(spark):
    """One million events over eight months, with too many logins for a sketch to count exactly."""
    row_id = col("id")
    login = (
        when(row_id % 3 == 0, "a third")
        .when(row_id % 300 < 5, "one percent")
        .when(row_id % 300 > 294, "")
        .when(row_id % 300 == 5, "a third of a percent")
        .otherwise(pmod(F.hash(row_id), 400_000).cast("string"))
    )
    event_time = add_months(lit("2024-01-01"), pmod(F.hash(-row_id), 8)).cast(
        "timestamp_ntz"
    )
    return spark.range(1_000_000).withColumns(
        {
            "event_type": lit("PushEvent"),
            "actor_login": login,
            "event_created_at": event_time,
        }
    )


def assert_growth_is_close(estimated, exact):
    """Assert status counts are within 5% of the month's active plus churned users, or within 3."""
    assert [row[:-5] for row in estimated] == [row[:-5] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert_estimates_close(
            [estimated_row], [exact_row], 5, 0, max(0.05 * sum(exact_row[-2:]), 3)
        )


def test_streaming_windows_are_merged_with_stored_windows(spark, data_dir):
    exact = collect_sql_rows(
        data_dir,
        "stream_window_exact_users",
        """SELECT false, * EXCLUDE (computed_at) FROM stored_windows
           UNION ALL
           SELECT true, * FROM stream_window_exact_users
           ANTI JOIN stored_windows USING (window_start, window_end)""",
    )
    result_df = live.stream_window_activity(spark, data_dir)
    actual = collect_sorted_rows(result_df, "is_new", *result_df.columns[:-1])
    assert_estimates_close(actual, exact, 1, **LIVE_TOLERANCE)
    assert [row for row in actual if not row[0]] == [row for row in exact if not row[0]]


def test_sliding_windows(spark, data_dir):
    exact = collect_sql_rows(
        data_dir,
        "timed_messages",
        """SELECT date_trunc('minute', event_created_at) - to_minutes(back) AS opens,
                  opens + INTERVAL 10 MINUTE AS closes, count(*), count(DISTINCT actor_login)
           FROM (SELECT *, unnest(range(10)) AS back FROM timed_messages)
           WHERE closes + INTERVAL 10 MINUTE <= (SELECT max(event_created_at) FROM timed_messages)
           GROUP BY opens""",
    )
    assert_estimates_close(
        collect_sorted_rows(live.stream_sliding_activity(spark, data_dir)),
        exact,
        1,
        **LIVE_TOLERANCE,
    )


def test_window_errors(spark, data_dir):
    exact = collect_sql_rows(
        data_dir,
        "timed_messages",
        """SELECT length, time_bucket(to_minutes(length), event_created_at),
                  count(DISTINCT actor_login), count(DISTINCT actor_login)
           FROM (SELECT *, unnest([10, 1440]) AS length FROM timed_messages) GROUP BY 1, 2""",
    )
    actual = collect_sorted_rows(windows.approx_window_error(spark, data_dir))
    assert_estimates_close([row[:-1] for row in actual], exact, 1, **LIVE_TOLERANCE)
    for *_, exact_users, estimate, relative_error in actual:
        assert relative_error == (
            (estimate - exact_users) / exact_users if exact_users else None
        )


def test_active_users_by_period(spark, data_dir):
    exact = collect_sql_rows(
        data_dir,
        "contributions",
        """SELECT grain, CAST(date_trunc(grain, event_created_at) AS DATE),
                  count(*), count(DISTINCT user_id)
           FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM contributions)
           GROUP BY 1, 2""",
    )
    actual = collect_sorted_rows(estimates.approx_active_user_rollup(spark, data_dir))
    assert_estimates_close(actual, exact, 1, **SKETCH_TOLERANCE)


def test_rolling_active_users(spark, data_dir):
    exact = collect_sql_rows(
        data_dir,
        "contributions, rolling_growth_summary",
        """SELECT as_of_day, count(*) FILTER (age = 0), count(DISTINCT user_id) FILTER (age = 0),
                  count(DISTINCT user_id) FILTER (age < 7), count(DISTINCT user_id)
           FROM rolling_growth_summary
           LEFT JOIN (SELECT *, CAST(unnest(range(28)) AS INTEGER) AS age FROM contributions)
             ON as_of_day = CAST(event_created_at AS DATE) + age
           GROUP BY as_of_day""",
    )
    actual = collect_sorted_rows(estimates.approx_rolling_active_users(spark, data_dir))
    assert_estimates_close([row[:-1] for row in actual], exact, 3, **SKETCH_TOLERANCE)
    for (*_, dau, wau, mau, stickiness), exact_row in zip(actual, exact):
        assert [users == 0 for users in (dau, wau, mau)] == [
            n == 0 for n in exact_row[2:]
        ]
        assert stickiness == (dau / mau if mau else None)


def test_growth_from_sketches(spark, data_dir):
    exact = collect_sql_rows(
        data_dir,
        "contributions, state_counts",
        """SELECT activity_month, (SELECT count(*) FROM contributions WHERE month = activity_month),
                  * EXCLUDE (activity_month, dormant_users)
           FROM state_counts""",
    )
    assert_growth_is_close(
        collect_sorted_rows(estimates.approx_growth_summary(spark, data_dir)), exact
    )


def test_delivery_lag_percentiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    hourly_lags = collect_sql_rows(
        data_dir,
        "timed_messages",
        """SELECT date_trunc('hour', appended_at),
                  list_sort(list((epoch_us(appended_at) - epoch_us(event_created_at)) / 1000000))
           FROM timed_messages GROUP BY 1""",
    )
    actual = collect_sorted_rows(estimates.approx_delivery_lag(spark, data_dir))
    assert [(*row[:2], row[-1]) for row in actual] == [
        (h, len(lags), lags[-1]) for h, lags in hourly_lags
    ]
    for row, (_, lags) in zip(actual, hourly_lags):
        tolerance = len(lags) / 200 + 1
        for quantile, lag in zip((0.5, 0.9, 0.99), row[2:5]):
            first_rank = bisect_left(lags, lag) + 1
            last_rank = bisect_right(lags, lag)
            assert (
                lag in lags
                and first_rank - tolerance
                <= quantile * len(lags)
                <= last_rank + tolerance
            )


def test_heavy_actors(spark, data_dir):
    count_sql = "SELECT actor_login, count(*) FROM raw_events GROUP BY actor_login"
    exact = dict(collect_sql_rows(data_dir, "live_events", count_sql))
    threshold = sum(exact.values()) / 100
    actual = collect_sorted_rows(estimates.approx_heavy_actors(spark, data_dir))
    assert {login for login in exact if exact[login] >= threshold} <= {
        row[0] for row in actual
    }
    for login, estimate, is_bot in actual:
        assert abs(estimate - exact[login]) <= threshold / 2 <= exact[login]
        assert is_bot == ("[bot]" in login.lower())


def test_finds_heavy_hitters_at_high_cardinality(crowd):
    actual = collect_sorted_rows(
        sketching.find_heavy_hitters(crowd), "actor_login", "estimated_events"
    )
    exact = [("", 13_332), ("a third", 333_334), ("one percent", 10_002)]
    assert_estimates_close(actual, exact, 1, share=0, at_least=5000)


def test_growth_estimates_are_within_tolerance_at_high_cardinality(crowd):
    exact = collect_sorted_rows(growth_summary(crowd).drop("quick_ratio"))
    estimated_df = sketching.estimated_growth(sketching.monthly_sketches(crowd)).drop(
        "contributions"
    )
    assert_growth_is_close(collect_sorted_rows(estimated_df), exact)


def test_window_estimates_are_within_tolerance_at_high_cardinality(crowd):
    errors = collect_sorted_rows(
        estimate_errors(crowd, [10]), "exact_users", "relative_error"
    )
    assert len(errors) == 8
    assert all(users > 50_000 and abs(error) < 0.05 for users, error in errors)
