"""Model-based queries for contributor scoring, segmentation and account linking."""

from pyspark.sql import DataFrame, SparkSession

from growthflow.models import automation, linking, next_month
from growthflow.models.segments import segment_contributors
from growthflow.schemas import EVENTS
from growthflow.scratch import create_scratch_dir
from growthflow.sources.folder import read_table


def _load_user_history(spark: SparkSession, data_dir: str) -> next_month.UserHistory:
    return next_month.build_user_history(read_table(spark, data_dir, EVENTS))


def _model_path(spark: SparkSession) -> str:
    return f"{create_scratch_dir(spark, 'models')}/model"


def churn_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active contributor's churn probability and outcome for the latest month."""
    history = _load_user_history(spark, data_dir)
    predictions = next_month.train_and_test(
        next_month.CHURN, history, _model_path(spark)
    )
    return predictions.toDF("user_id", "churn_probability", "churned")


def comeback_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inactive user's resurrection probability and outcome for the latest month."""
    history = _load_user_history(spark, data_dir)
    predictions = next_month.train_and_test(
        next_month.COMEBACK, history, _model_path(spark)
    )
    return predictions.toDF("user_id", "comeback_probability", "resurrected")


def churn_watchlist(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict each current contributor's next-month churn probability for early intervention.

    If ``model_path`` is not provided, a model is trained first.
    """
    history = next_month.history_to_date(read_table(spark, data_dir, EVENTS))
    if model_path is None:
        model_path = _model_path(spark)
        next_month.train_and_test(next_month.CHURN, history, model_path)
    predictions = next_month.score_latest_month(next_month.CHURN, history, model_path)
    return predictions.toDF("user_id", "churn_probability")


def automation_account_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score high-activity accounts by similarity to labeled bots to detect unlabeled ones."""
    return automation.score_accounts(read_table(spark, data_dir, EVENTS))


def human_growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly growth summary without the unmarked accounts that behave like bots."""
    events = read_table(spark, data_dir, EVENTS)
    return automation.growth_excluding_automation(
        events, automation.score_accounts(events)
    )


def contributor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contributors into four segments, from drive-by to core."""
    return segment_contributors(read_table(spark, data_dir, EVENTS))


def link_renamed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of old and new logins that likely belong to one user, with match evidence."""
    return linking.link_logins(read_table(spark, data_dir, EVENTS))


def linked_growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly growth summary without the false churn and newcomers of changed logins."""
    events = read_table(spark, data_dir, EVENTS)
    return linking.growth_with_linked_logins(events, linking.link_logins(events))
