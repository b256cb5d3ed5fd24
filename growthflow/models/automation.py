"""Detect unmarked automated accounts with a classifier trained on the behaviour of marked bots."""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    cos,
    count,
    count_distinct,
    count_if,
    datediff,
    hour,
    hypot,
    log,
    log1p,
    pmod,
    sin,
    to_date,
    weekday,
    xxhash64,
)

from growthflow.functions.events import (
    CONTRIBUTION_TYPES,
    PASSIVE_TYPES,
    is_bot,
    is_placeholder,
)
from growthflow.functions.sketches import bitmask_agg
from growthflow.functions.times import hour_to_angle
from growthflow.models import logistic
from growthflow.operators.growth import aggregate_activity, summarize_growth
from growthflow.reporting import Reporter, log_report
from growthflow.scratch import materialize

_EVENT_TYPES = (*CONTRIBUTION_TYPES, *PASSIVE_TYPES)
_SATURDAY = 5


def score_accounts(
    events_df: DataFrame,
    min_events: int = 20,
    num_folds: int = 4,
    report: Reporter = log_report,
) -> DataFrame:
    """Predict the bot probability of each account with at least ``min_events`` non-placeholder events.

    Predictions are out-of-fold: each fold of accounts is scored by a model trained on the others.
    The login string is used only for the label; features and folds are derived from behaviour.
    """
    accounts_df = materialize(
        aggregate_account_behaviour(events_df)
        .filter(col("events") >= min_events)
        .select(
            "actor_login",
            "events",
            is_bot().alias("label"),
            logistic.feature_array(_features()),
            pmod(xxhash64("events", "first_day", "last_day", "hours"), num_folds).alias(
                "fold"
            ),
        )
    )

    def score_fold(fold: int) -> DataFrame:
        model = logistic.fit(accounts_df.filter(col("fold") != fold), len(_features()))
        return logistic.predict(model, accounts_df.filter(col("fold") == fold))

    spark = events_df.sparkSession
    with ThreadPoolExecutor(num_folds) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(score_fold), n)
            for n in range(num_folds)
        ]
    scored_df = materialize(
        reduce(DataFrame.union, [future.result() for future in futures])
    )
    report(
        "automation_model",
        logistic.evaluate_auc(scored_df.withColumn("baseline", col("events"))),
    )
    return scored_df.select(
        "actor_login",
        "events",
        col("label").alias("marked_bot"),
        col("probability").alias("bot_probability"),
    )


def growth_excluding_automation(
    events_df: DataFrame, scores_df: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """The monthly growth summary without the accounts whose score reaches a threshold."""
    automated_df = scores_df.filter(col("bot_probability") >= threshold)
    bot_logins_df = automated_df.select(col("actor_login").alias("user_id"))
    return summarize_growth(
        aggregate_activity(events_df).join(bot_logins_df, "user_id", "left_anti")
    )


def aggregate_account_behaviour(events_df: DataFrame) -> DataFrame:
    """Aggregate activity timing, event type counts and repository counts per login."""
    event_time = col("event_created_at")
    event_date = to_date(event_time)
    hour_angle = hour_to_angle(event_time)
    return (
        events_df.filter(~is_placeholder())
        .groupBy("actor_login")
        .agg(
            count("*").alias("events"),
            count_distinct("repo_name").alias("repos"),
            count_distinct(event_date).alias("days"),
            F.min(event_date).alias("first_day"),
            F.max(event_date).alias("last_day"),
            bitmask_agg(hour(event_time)).alias("hours"),
            hypot(avg(sin(hour_angle)), avg(cos(hour_angle))).alias("routine"),
            count_if(weekday(event_date) >= _SATURDAY).alias("weekend"),
            *[
                count_if(col("event_type") == event_type).alias(event_type)
                for event_type in _EVENT_TYPES
            ],
        )
    )


def _features() -> list[Column]:
    """Return the feature columns.

    ``routine`` is 1 for activity concentrated in one hour of the day and 0 for activity spread
    evenly over all hours.
    """
    return [
        *map(log, ("events", "repos", "days")),
        log1p(datediff("last_day", "first_day")),
        bit_count("hours") / 24,
        col("routine"),
        col("routine") * log("days"),
        *[col(count_col) / col("events") for count_col in ("weekend", *_EVENT_TYPES)],
    ]
