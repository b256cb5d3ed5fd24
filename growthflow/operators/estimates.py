"""Approximate contributor counts using sketches, whose size is bounded regardless of cardinality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    sequence,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    zeroifnull,
)

from growthflow.functions.events import is_bot, is_contribution
from growthflow.functions.periods import DAY, MONTH, WEEK, YEAR, Grain
from growthflow.functions.sketches import login_hash, login_sketch
from growthflow.operators.series import fill_gaps, period_window, trim_calendar

# 0.6% standard error, using at most 32 KB per day.
DAILY_PRECISION = 15
# Exact up to 2 ** 17 users, then a sample of that size, using about 1 MB per month.
MONTHLY_PRECISION = 17

ROLLUP_GRAINS = {"day": DAY, "week": WEEK, "month": MONTH, "year": YEAR}
ROLLING_SPANS = {"users_1_day": 1, "users_7_days": 7, "users_28_days": 28}

# Pre-merge each period's partial sketches in this many groups so no single task merges them all.
_MERGE_GROUPS = 64


def daily_union() -> Column:
    """Return the aggregate expression that merges daily sketches."""
    return hll_union_agg("users")


def monthly_union(precision: int = MONTHLY_PRECISION) -> Column:
    """Return the aggregate expression that merges monthly sketches."""
    return theta_union_agg("users", precision)


def merge_sketches(
    sketches: DataFrame, period_column: str, union_agg: Column, *extra_aggs: Column
) -> DataFrame:
    """Merge the sketches of each period into one, with optional additional aggregates."""
    return sketches.groupBy(period_column).agg(
        F.sum("contributions").alias("contributions"),
        union_agg.alias("users"),
        *extra_aggs,
    )


def daily_sketches(events: DataFrame) -> DataFrame:
    """Return the contribution count and a HyperLogLog sketch of ``users`` for each day."""
    return _build_sketches(events, DAY, login_sketch(DAILY_PRECISION), daily_union())


def monthly_sketches(
    events: DataFrame, precision: int = MONTHLY_PRECISION
) -> DataFrame:
    """Return the contribution count and a Theta sketch of ``users`` for each month.

    Unlike HyperLogLog, Theta sketches support set intersection and difference.
    """
    sketch_agg = theta_sketch_agg(login_hash(), precision)
    return _build_sketches(events, MONTH, sketch_agg, monthly_union(precision))


def _merge_group() -> Column:
    return spark_partition_id() % _MERGE_GROUPS


def _build_sketches(
    events: DataFrame, grain: Grain, sketch_agg: Column, union_agg: Column
) -> DataFrame:
    partial_sketches = (
        events.filter(is_contribution())
        .withColumns(
            {"period": grain.of("event_created_at"), "merge_group": _merge_group()}
        )
        .groupBy("period", "merge_group")
        .agg(count("*").alias("contributions"), sketch_agg.alias("users"))
    )
    return merge_sketches(partial_sketches, "period", union_agg).select(
        grain.label(), "contributions", "users"
    )


def _estimated_users(sketch: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch))


def active_user_rollup(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into contributions and estimated users per day, week, month and year."""
    periods = [
        struct(
            lit(name).alias("grain"),
            grain.first_day(grain.of(DAY.column)).alias("period_start"),
        )
        for name, grain in ROLLUP_GRAINS.items()
    ]
    return (
        sketches.select(inline(array(*periods)), "contributions", "users")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("contributions").alias("contributions"),
            _estimated_users(col("users")).alias("active_users"),
        )
    )


def rolling_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate trailing 1-, 7- and 28-day active users for each day from daily sketches."""
    day_offset = col("age")
    day_offsets = sequence(lit(0), lit(max(ROLLING_SPANS.values()) - 1))
    rolling_aggs = [
        _estimated_users(when(day_offset < window_days, col("users"))).alias(name)
        for name, window_days in ROLLING_SPANS.items()
    ]
    same_day_contributions = when(day_offset == 0, col("contributions")).otherwise(0)
    daily_counts = (
        sketches.withColumn("age", explode(day_offsets))
        .groupBy((DAY.of(DAY.column) + day_offset).alias("period"))
        .agg(F.sum(same_day_contributions).alias("contributions"), *rolling_aggs)
    )
    return fill_gaps(trim_calendar(daily_counts, "contributions")).select(
        DAY.label(name="as_of_day"),
        "contributions",
        *ROLLING_SPANS,
        try_divide("users_1_day", "users_28_days").alias("stickiness"),
    )


def estimated_growth(
    sketches: DataFrame, precision: int = MONTHLY_PRECISION
) -> DataFrame:
    """Estimate each month's status counts using set operations on monthly sketches."""
    month, users = col("period"), col("users")
    preceding_months = period_window().rowsBetween(Window.unboundedPreceding, -1)
    is_consecutive = lag(month).over(period_window()) == month - 1
    user_sets = sketches.withColumn("period", MONTH.of(MONTH.column)).withColumns(
        {
            "ever_before": monthly_union(precision).over(preceding_months),
            "just_before": when(is_consecutive, lag(users).over(period_window())),
        }
    )

    def estimate_intersection(sketch_column: str) -> Column:
        return zeroifnull(
            theta_sketch_estimate(theta_intersection(users, sketch_column))
        )

    counts = user_sets.select(
        month,
        "contributions",
        theta_sketch_estimate(users).alias("active_users"),
        estimate_intersection("ever_before").alias("returning_users"),
        estimate_intersection("just_before").alias("retained_users"),
    )
    active, returning, retained = map(
        col, ("active_users", "returning_users", "retained_users")
    )
    prev_active = lag(active, 1, 0).over(period_window())
    return fill_gaps(counts).select(
        MONTH.label(),
        "contributions",
        greatest(active - returning, lit(0)).alias("new_users"),
        retained,
        greatest(returning - retained, lit(0)).alias("resurrected_users"),
        greatest(prev_active - retained, lit(0)).alias("churned_users"),
        active,
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every login with at least ``min_share`` of all events, and none below half of that.

    A frequent-items sketch is built in a single pass, avoiding a shuffle by login. Its error is
    under a quarter of ``min_share``, so ``0.75 * min_share`` is a safe threshold.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(16 / min_share)
    partial_sketch = expr(f"approx_top_k_accumulate(actor_login, {max_items_tracked})")
    merged_sketch = expr(f"approx_top_k_combine(sketch, {max_items_tracked})")
    top_logins = expr(f"approx_top_k_estimate(sketch, {top_k})")
    return (
        events.withColumn("merge_group", _merge_group())
        .groupBy("merge_group")
        .agg(count("*").alias("total"), partial_sketch.alias("sketch"))
        # Group by a constant so empty input yields no rows; Spark cannot combine zero sketches.
        .groupBy(lit(True))
        .agg(F.sum("total").alias("total"), merged_sketch.alias("sketch"))
        .select("total", inline(top_logins).alias("actor_login", "estimated_events"))
        .filter(col("estimated_events") >= 0.75 * min_share * col("total"))
        .select("actor_login", "estimated_events", is_bot().alias("is_bot"))
    )
