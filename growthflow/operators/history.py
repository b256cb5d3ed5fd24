"""Convert rows of the history file into placeholder events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from growthflow.functions.events import PLACEHOLDER_TYPE, placeholder_id
from growthflow.functions.times import parse_date

# The repository covered by the history file, under the name it had at the time.
HISTORY_REPO = "vantorel/quillmesh"

REJECT_REASONS = ("no_user", "no_month", "bad_month")


def _reject_reason() -> Column:
    def is_blank(col_name: str) -> Column:
        return col(col_name).isNull() | (col(col_name) == "")

    return (
        when(is_blank("user_id"), "no_user")
        .when(is_blank("activity_month"), "no_month")
        .when(parse_date(col("activity_month")).isNull(), "bad_month")
    )


def rejected_history(history: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with their original values and a ``reason``."""
    return history.withColumn("reason", _reject_reason()).filter(
        col("reason").isNotNull()
    )


def placeholder_events(history: DataFrame, repo_name: str = HISTORY_REPO) -> DataFrame:
    """Create one contribution event per distinct valid row, at midnight on the row's date."""
    user = col("user_id")
    month = col("activity_month")
    valid_history = (
        history.select(user, month).filter(_reject_reason().isNull()).distinct()
    )
    return valid_history.select(
        placeholder_id(user, month).alias("event_id"),
        lit(PLACEHOLDER_TYPE).alias("event_type"),
        user.alias("actor_login"),
        lit(repo_name).alias("repo_name"),
        month.try_cast("timestamp_ntz").alias("event_created_at"),
    )
