"""Exact percentiles of groups that are too large for one task."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, explode, lit, shiftright, when

from growthflow.scratch import materialize

# Bits resolved by each radix selection step, working from the most significant bits down.
_RADIX_BITS = 20


def exact_percentiles(
    df: DataFrame,
    group_col: str,
    value: str,
    percentiles: Mapping[str, int],
    **count_conditions: Column
) -> DataFrame:
    """Return the integer value at rank ``ceil(percent * n / 100)`` per group and named percentile.

    Uses radix selection on histograms: each step finds the bucket containing the target rank, and
    the next searches only that bucket. The input is scanned twice but never sorted, and the
    number of buckets a task sorts does not grow with the group size.

    Each keyword argument names a condition whose matching rows are counted during the first scan.
    """
    flags = [
        condition.cast("int").alias(name)
        for name, condition in count_conditions.items()
    ]
    values = df.select(
        group_col, col(value).alias("bucket"), lit(1).alias("count"), *flags
    )
    fine_histogram = materialize(
        _coarsen_histogram(values, group_col, *count_conditions)
    )
    group_size = F.sum("count").over(Window.partitionBy(group_col, "percent"))
    candidates = (
        _coarsen_histogram(fine_histogram, group_col)
        .withColumn("percent", explode(lit(sorted(set(percentiles.values())))))
        .withColumn(
            "rank", call_function("div", group_size * col("percent") + 99, lit(100))
        )
    )
    coarse_buckets = _locate_rank_buckets(candidates, group_col)
    fine_buckets = materialize(
        _locate_rank_buckets(
            _filter_child_buckets(fine_histogram, coarse_buckets, group_col), group_col
        )
    )
    exact_values = _locate_rank_buckets(
        _filter_child_buckets(values, fine_buckets, group_col), group_col
    )
    percentile_cols = [
        F.max(when(col("percent") == percent, col("parent"))).alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        exact_values.unionByName(
            fine_histogram.select(group_col, *count_conditions),
            allowMissingColumns=True,
        )
        .groupBy(group_col)
        .agg(*percentile_cols, *_sums(count_conditions))
    )


def _sums(col_names: Iterable[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in col_names]


def _parent_bucket() -> Column:
    return shiftright("bucket", _RADIX_BITS)


def _coarsen_histogram(
    histogram: DataFrame, group_col: str, *extra_counts: str
) -> DataFrame:
    return histogram.groupBy(group_col, _parent_bucket().alias("bucket")).agg(
        *_sums(["count", *extra_counts])
    )


def _filter_child_buckets(
    histogram: DataFrame, parent_buckets: DataFrame, group_col: str
) -> DataFrame:
    """Return the histogram buckets that fall within ``parent_buckets``, one level coarser."""
    return (
        histogram.withColumn("parent", _parent_bucket())
        .join(parent_buckets, [group_col, "parent"])
        .groupBy(group_col, "percent", "rank", "bucket")
        .agg(F.sum("count").alias("count"))
    )


def _locate_rank_buckets(candidates: DataFrame, group_col: str) -> DataFrame:
    """Return the bucket containing each target rank, as ``parent``, and the ``rank`` within it."""
    bucket_window = Window.partitionBy(group_col, "percent").orderBy("bucket")
    preceding_count = F.sum("count").over(bucket_window) - col("count")
    return (
        candidates.withColumn("rank", col("rank") - preceding_count)
        .filter(col("rank").between(1, col("count")))
        .select(group_col, "percent", "rank", col("bucket").alias("parent"))
    )
