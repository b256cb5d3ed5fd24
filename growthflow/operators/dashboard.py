"""Source tables for the three dashboard charts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, lit, when

from growthflow.functions.times import HOUR_SECONDS, add_seconds
from growthflow.operators.growth import ACTIVE_STATUSES
from growthflow.schemas import WINDOW_COUNTS, WINDOW_KEY

BREAK_EVEN_RATIO = 1.0


def composition(summary: DataFrame) -> DataFrame:
    """Unpivot a monthly summary for a diverging bar chart, negating the churned user counts."""
    value_columns = [col(f"{status}_users").alias(status) for status in ACTIVE_STATUSES]
    value_columns.append((-col("churned_users")).alias("churned"))
    return summary.unpivot("activity_month", value_columns, "status", "users")


def ratio_trend(summary: DataFrame) -> DataFrame:
    """Compare each month's Quick Ratio with the break-even threshold and flag crossings."""
    ratio = col("quick_ratio")
    direction = when(ratio > BREAK_EVEN_RATIO, "growing").when(
        ratio < BREAK_EVEN_RATIO, "shrinking"
    )
    preceding_months = Window.orderBy("activity_month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev_direction = last(direction, ignorenulls=True).over(preceding_months)
    return summary.select(
        "activity_month",
        ratio,
        lit(BREAK_EVEN_RATIO).alias("break_even"),
        when(ratio == BREAK_EVEN_RATIO, "even").otherwise(direction).alias("direction"),
        coalesce(direction != prev_direction, lit(False)).alias("crossed"),
    )


def latest_windows(windows: DataFrame, hours: int = 24) -> DataFrame:
    """Return the stored windows that start within ``hours`` of the latest window start."""
    latest_start = windows.agg(F.max("window_start")).scalar()
    is_recent = col("window_start") > add_seconds(latest_start, -hours * HOUR_SECONDS)
    return windows.filter(is_recent).select(*WINDOW_KEY, *WINDOW_COUNTS)
