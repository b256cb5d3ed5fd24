"""Tests for the classification and clustering models: holdout performance and data leakage."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, md5, when

from growthflow.functions.events import BOT_MARKER, is_bot
from growthflow.functions.times import month_start
from growthflow.models import automation, next_month
from growthflow.models.segments import segment_contributors
from growthflow.operators.growth import growth_summary
from growthflow.plans import models
from growthflow.schemas import EVENTS
from growthflow.sources.folder import read_table
from tests.support.comparisons import collect_sql_rows
from tests.support.rows import (
    make_monthly_events_df,
    parse_timestamp,
    make_event,
    make_events_df,
    make_df,
    collect_sorted_rows,
)

parametrize_forecasts = pytest.mark.parametrize(
    "forecast",
    [next_month.CHURN, next_month.COMEBACK],
    ids=lambda forecast: forecast.name,
)

# For each forecast, select the latest month's eligible users with their label and baseline score.
LATEST_MONTH_SQL = "FROM user_states WHERE month = (SELECT max(month) FROM user_states)"
OUTCOME_QUERIES = {
    "churn_model": f"""
        SELECT user_id, NOT active,
               -len([m FOR m IN months IF m < month AND m >= month - INTERVAL 6 MONTH])
        {LATEST_MONTH_SQL} AND was_active""",
    "comeback_model": f"""
        SELECT user_id, active, list_max([m FOR m IN months IF m < month]) - month
        {LATEST_MONTH_SQL} AND NOT was_active AND list_min(months) < month""",
}


@pytest.fixture
def events(spark, folders):
    return read_table(spark, folders["sample"], EVENTS)


def compute_roc_auc(scores, labels):
    """Return the probability that a positive example outscores a negative one; ties count 0.5."""
    scores = np.array(scores, dtype=float)
    labels = np.array(labels)
    return (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2


@parametrize_forecasts
def test_forecast_auc_is_near_or_above_baseline(
    events, folders, tmp_path, reports, forecast
):
    users, outcomes, baseline_scores = zip(
        *collect_sql_rows(
            folders["sample"], "user_states", OUTCOME_QUERIES[forecast.name]
        )
    )
    history = next_month.build_user_history(events)
    predictions_df = next_month.train_and_test(
        forecast, history, str(tmp_path / "m"), report=reports
    )
    scored_users, probabilities, labels = zip(*collect_sorted_rows(predictions_df))

    assert (scored_users, labels) == (users, outcomes)
    assert all(0 <= probability <= 1 for probability in probabilities)
    auc, baseline_auc = (
        compute_roc_auc(s, outcomes) for s in (probabilities, baseline_scores)
    )
    assert auc >= baseline_auc - 0.02
    (metrics,) = reports[forecast.name]
    assert metrics["auc"] == pytest.approx(auc, abs=0.005)
    assert metrics["baseline_auc"] == pytest.approx(baseline_auc, abs=0.005)


@parametrize_forecasts
def test_holdout_month_does_not_leak_into_predictions(events, tmp_path, forecast):
    def train_and_predict(events_df, model_name):
        history = next_month.build_user_history(events_df)
        predictions_df = next_month.train_and_test(
            forecast, history, str(tmp_path / model_name)
        )
        return dict(collect_sorted_rows(predictions_df, "user_id", "probability"))

    month = month_start("event_created_at")
    is_latest_month = month == events.agg(F.max(month)).first()[0]
    masked_login = when(is_latest_month, "a stranger").otherwise(col("actor_login"))
    masked_predictions = train_and_predict(
        events.withColumn("actor_login", masked_login), "altered"
    )
    assert masked_predictions == pytest.approx(train_and_predict(events, "original"))


def test_watchlist_scores_all_currently_active_users(spark, folders):
    active_users = collect_sql_rows(
        folders["odd"], "user_states", f"SELECT user_id {LATEST_MONTH_SQL} AND active"
    )
    scored_rows = collect_sorted_rows(models.churn_watchlist(spark, folders["odd"]))
    assert [row[:1] for row in scored_rows] == active_users
    assert all(0 <= probability <= 1 for _, probability in scored_rows)


def test_saved_model_is_reused_and_can_be_retrained(spark, events, folders, tmp_path):
    def collect_watchlist_scores():
        return [
            risk
            for _, risk in collect_sorted_rows(
                models.churn_watchlist(spark, folders["sample"], model_path)
            )
        ]

    model_path = str(tmp_path / "m")
    history = next_month.history_to_date(events)
    next_month.train_and_test(next_month.CHURN, history, model_path, training_months=0)
    assert np.allclose(collect_watchlist_scores(), 0.5)
    next_month.train_and_test(next_month.CHURN, history, model_path)
    assert np.std(collect_watchlist_scores()) > 0.1


@parametrize_forecasts
def test_partial_month_scores_are_calibrated(spark, folders, tmp_path, forecast):
    events = read_table(spark, folders["large"], EVENTS)
    history = next_month.history_to_date(
        events.filter("event_created_at < '2025-07-04'")
    )
    next_month.train_and_test(forecast, history, str(tmp_path))
    users, scores = zip(
        *collect_sorted_rows(
            next_month.score_latest_month(forecast, history, str(tmp_path))
        )
    )

    august_users_sql = (
        "SELECT DISTINCT user_id FROM contributions WHERE month = '2025-08-01'"
    )
    active_users = set(
        collect_sql_rows(folders["large"], "contributions", august_users_sql)
    )
    outcomes = [((user,) in active_users) != forecast.of_active_users for user in users]
    assert np.mean(scores) == pytest.approx(np.mean(outcomes), abs=0.04)
    assert compute_roc_auc(scores, outcomes) > 0.7


def test_account_behaviour_counts_distinct_repos_and_days_exactly():
    def make_multi_repo_events(count):
        days = [
            parse_timestamp("2020-01-01") + timedelta(days=n // 2) for n in range(count)
        ]
        return [make_event(str(count), day, repo=str(n)) for n, day in enumerate(days)]

    behaviour_df = automation.aggregate_account_behaviour(
        make_events_df(*make_multi_repo_events(100), *make_multi_repo_events(1000))
    )
    assert collect_sorted_rows(behaviour_df, "repos", "days") == [
        (100, 50),
        (1000, 500),
    ]


def test_forecast_without_training_data_predicts_even_odds(tmp_path):
    history = next_month.build_user_history(
        make_monthly_events_df(ann="2024-01 2024-02", bob="2024-01")
    )
    predictions_df = next_month.train_and_test(
        next_month.CHURN, history, str(tmp_path / "m")
    )
    expected_score = pytest.approx(0.5)
    assert collect_sorted_rows(predictions_df) == [
        ("ann", expected_score, False),
        ("bob", expected_score, True),
    ]


def test_bot_detection_uses_behaviour_not_login(events, folders, reports):
    scored_df = automation.score_accounts(events, report=reports)
    logins, volumes, labels, scores = zip(*collect_sorted_rows(scored_df))
    assert list(zip(logins, volumes, labels)) == collect_sql_rows(
        folders["sample"],
        "live_events",
        """SELECT actor_login, count(*), contains(lower(actor_login), '[bot]')
           FROM live_events GROUP BY actor_login HAVING count(*) >= 20""",
    )
    auc = compute_roc_auc(scores, labels)
    assert auc > compute_roc_auc(volumes, labels)
    assert reports["automation_model"][0]["auc"] == pytest.approx(auc, abs=0.005)

    masked_login = concat(md5("actor_login"), when(is_bot(), BOT_MARKER).otherwise(""))
    masked_scores_df = automation.score_accounts(
        events.withColumn("actor_login", masked_login)
    )
    assert [
        s for (s,) in collect_sorted_rows(masked_scores_df, "bot_probability")
    ] == pytest.approx(sorted(scores))


def test_accounts_are_scored_without_labelled_bots():
    scored_df = automation.score_accounts(
        make_monthly_events_df(ann="2024-01 " * 20, bob="2024-01 " * 19)
    )
    ((login, volume, label, probability),) = collect_sorted_rows(scored_df)
    assert (login, volume, label) == ("ann", 20, False)
    assert 0 <= probability <= 1


def test_human_growth_excludes_predicted_bots():
    human_events_df = make_monthly_events_df(ann="2024-01 2024-02", unscored="2024-01")
    scores_df = make_df(
        "actor_login string, bot_probability double", [("ann", 0.1), ("sync", 0.9)]
    )
    actual_df = automation.growth_excluding_automation(
        human_events_df.union(make_monthly_events_df(sync="2024-02")), scores_df
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        growth_summary(human_events_df)
    )


@pytest.mark.parametrize("folder", ["sample", "odd"])
def test_users_are_assigned_to_nearest_segment_centroid(
    spark, folders, reports, folder
):
    events = read_table(spark, folders[folder], EVENTS)
    rows = collect_sorted_rows(segment_contributors(events, report=reports))
    assert [row[:-1] for row in rows] == collect_sql_rows(
        folders[folder],
        "contributor_lifecycle",
        """SELECT user_id, contributions, active_months,
                  date_diff('month', last_month, max(last_month) OVER ())
           FROM contributor_lifecycle""",
    )
    contributions, active_months, idle_months, segments = np.array(
        [row[1:] for row in rows]
    ).T
    features = np.column_stack([np.log(contributions), active_months, idle_months])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    masks = [segments == segment for segment in range(4)]
    distances = [
        np.linalg.norm(features - features[mask].mean(axis=0), axis=1) for mask in masks
    ]

    assert (np.argmin(distances, axis=0) == segments).mean() >= 0.98
    assert np.all(np.diff([contributions[mask].mean() for mask in masks]) >= 0)
    assert [reports[f"segment_{n}"][0]["users"] for n in range(4)] == list(
        map(sum, masks)
    )


def test_segment_count_is_capped_by_distinct_feature_vectors():
    events = make_monthly_events_df(ann="2024-01", bob="2024-01", cy="2024-01 2024-01")
    actual = collect_sorted_rows(segment_contributors(events), "user_id", "segment")
    assert actual == [("ann", 0), ("bob", 0), ("cy", 1)]
