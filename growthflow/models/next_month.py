"""Predict next month's churn for active users and reactivation for lapsed users.

Each example is a month-end snapshot of a user, with point-in-time features and a label from the
following month. The latest month is held out and used only for test labels.

To score an incomplete month, every historical month is truncated at the same cutoff day, which
avoids training-serving skew. The model folder retains every saved version.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    dayofmonth,
    explode,
    greatest,
    lead,
    least,
    lit,
    log,
    log1p,
    sequence,
    when,
)

from growthflow.files import Folder
from growthflow.functions.events import is_contribution
from growthflow.functions.sketches import bitmask_agg
from growthflow.models import logistic
from growthflow.operators.growth import aggregate_activity, with_adjacent_periods
from growthflow.operators.series import period_window
from growthflow.reporting import Reporter, log_report
from growthflow.scratch import materialize, materialize_with_metrics

# Rolling window sizes, in months, for counting a user's recent activity.
_LOOKBACK_MONTHS = (3, 6, 12)
_MAX_DAY_OF_MONTH = 31


@dataclass(frozen=True)
class ForecastSpec:
    """Definition of a next-month prediction task.

    Attributes:
        name: Stage name under which evaluation metrics are reported.
        of_active_users: True to predict churn of active users, False for reactivation of lapsed ones.
        baseline: A simple ranking that the model should outperform.
    """

    name: str
    of_active_users: bool
    baseline: Callable[[], Column]


CHURN = ForecastSpec("churn_model", True, lambda: -col("months_of_last_6"))
COMEBACK = ForecastSpec("comeback_model", False, lambda: -col("months_away"))


@dataclass(frozen=True)
class UserHistory:
    """Activity to date for each active user-month, and the period index of the latest month.

    A snapshot covers its own month through the cutoff ``day``, and earlier months in full.
    """

    months: DataFrame
    newest: int
    day: int


def train_and_test(
    forecast: ForecastSpec,
    history: UserHistory,
    model_path: str,
    training_months: int = 12,
    report: Reporter = log_report,
) -> DataFrame:
    """Train on the months before the latest, save the model, and evaluate it on the latest month.

    Training uses the last ``training_months`` months with known outcomes. This limits the training
    set size and keeps the model current; features still use the full history.

    Returns ``user_id``, ``probability`` and the observed outcome as ``label``.
    """
    test_month = history.newest - 1
    train_df = _build_examples(
        forecast, history, test_month - training_months, test_month - 1
    )
    model = logistic.fit(train_df, len(_features()))
    _save(model, Folder(train_df.sparkSession, model_path), history.day)
    test_df = _build_examples(forecast, history, test_month, test_month)
    scored_df = materialize(logistic.predict(model, test_df))
    report(forecast.name, logistic.evaluate_auc(scored_df))
    return scored_df.select("user_id", "probability", "label")


def score_latest_month(
    forecast: ForecastSpec, history: UserHistory, model_path: str
) -> DataFrame:
    """Predict each user's ``probability`` for the month after the latest, using a saved model.

    Loads the most recent version among those trained with the closest cutoff day.
    """
    versions = Folder(history.months.sparkSession, model_path).names("[0-9]*-day-*")
    if not versions:
        raise FileNotFoundError(f"No model has been saved in {model_path}.")
    closest_version = min(
        reversed(versions), key=lambda version: abs(int(version[-2:]) - history.day)
    )
    examples_df = _build_examples(forecast, history, history.newest, history.newest)
    scored_df = logistic.predict(
        logistic.Model.load(f"{model_path}/{closest_version}"), examples_df
    )
    return scored_df.select("user_id", "probability")


def history_to_date(events_df: DataFrame) -> UserHistory:
    """Build the user history, using the latest contribution's day of month as the cutoff."""
    latest_day_df = events_df.filter(is_contribution()).agg(
        dayofmonth(F.max("event_created_at"))
    )
    return build_user_history(events_df, latest_day_df.first()[0] or _MAX_DAY_OF_MONTH)


def build_user_history(
    events_df: DataFrame, cutoff_day: int = _MAX_DAY_OF_MONTH
) -> UserHistory:
    """Aggregate events into the monthly user history needed for training and scoring."""
    day = dayofmonth("event_created_at")
    full_month_aggs = _monthly_aggregates(day)
    cutoff_aggs = _monthly_aggregates(when(day <= cutoff_day, day))
    activity_df = aggregate_activity(
        events_df,
        **full_month_aggs,
        **{f"cut_{name}": agg for name, agg in cutoff_aggs.items()},
    )
    user_window = period_window("user_id")
    lookback_windows = {n: user_window.rangeBetween(1 - n, 0) for n in _LOOKBACK_MONTHS}
    history_cols = {
        **{
            f"months_of_last_{n}": count("*").over(lookback_windows[n])
            for n in _LOOKBACK_MONTHS
        },
        "days_of_last_6": F.sum("days").over(lookback_windows[6]),
        "months_ever": count("*").over(user_window),
        "tenure": col("period") - F.min("period").over(user_window),
        "next_is_after_cut": lead("cut_days").over(user_window) == 0,
        "after_next": lead("period", 2).over(user_window),
    }
    history_df = with_adjacent_periods(activity_df).withColumns(history_cols)
    months_df, metrics = materialize_with_metrics(history_df, newest=F.max("period"))
    return UserHistory(months_df, metrics["newest"] or 0, cutoff_day)


def _monthly_aggregates(day: Column) -> dict[str, Column]:
    return {
        "contributions": count(day),
        "days": bit_count(bitmask_agg(day)),
        "last_day": F.max(day),
    }


def _save(model: logistic.Model, folder: Folder, cutoff_day: int) -> None:
    """Publish a new model version with a single rename, so scoring never reads a partial write."""
    with folder.staging() as staging_path:
        model.save(staging_path)
        version = int((folder.last("[0-9]*-day-*") or "0").partition("-")[0]) + 1
        while not folder.publish_folder(
            staging_path, f"{version:06d}-day-{cutoff_day:02d}"
        ):
            version += 1


def _features() -> list[Column]:
    count_cols = (
        "contributions",
        "days",
        "days_of_last_6",
        "months_ever",
        "tenure",
        "months_away",
    )
    return [
        *map(log1p, count_cols),
        *[col(f"months_of_last_{n}") / n for n in _LOOKBACK_MONTHS],
        col("last_day") / 31,
        col("status") == "new",
        log1p("months_away") * log("months_ever"),
        # Cumulative features grow with the history. Control for that so it is not read as loyalty.
        col("months_ago") / 12,
    ]


def _build_examples(
    forecast: ForecastSpec, history: UserHistory, start_month: int, end_month: int
) -> DataFrame:
    """Build month-end examples for the forecast's users, from ``start_month`` through ``end_month``."""
    month, as_of = col("period"), col("as_of")
    if forecast.of_active_users:
        active_df = history.months.filter(
            month.between(start_month, end_month) & (col("cut_days") > 0)
        )
        snapshots_df = active_df.withColumns(
            {
                "as_of": month,
                "days_of_last_6": col("days_of_last_6") - col("days") + col("cut_days"),
                **{
                    name: col(f"cut_{name}")
                    for name in ("contributions", "days", "last_day")
                },
            }
        )
    else:
        inactive_start = greatest(month + 1, lit(start_month))
        reactivation_month = col("next") + col("next_is_after_cut").cast("int")
        inactive_end = least(reactivation_month - 1, lit(end_month))
        inactive_months = when(
            inactive_start <= inactive_end, sequence(inactive_start, inactive_end)
        )
        snapshots_df = history.months.withColumn("as_of", explode(inactive_months))
    is_active_next_month = col("next").eqNullSafe(as_of + 1) | col(
        "after_next"
    ).eqNullSafe(as_of + 1)
    recency_cols = {"months_away": as_of - month, "months_ago": history.newest - as_of}
    return snapshots_df.withColumns(recency_cols).select(
        "user_id",
        logistic.feature_array(_features()),
        (is_active_next_month != forecast.of_active_users).alias("label"),
        forecast.baseline().alias("baseline"),
    )
