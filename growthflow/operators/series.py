"""Operators for time series of counts.

A *calendar* is a table with one row per integer ``period`` (a day, a month or a duration in
months) and count columns. Its size is bounded by the time range regardless of event volume, so it
can be sorted in a single task. For finer-grained series, use :func:`with_exclusive_scan`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lag,
    lead,
    posexplode,
    sequence,
    when,
)


def period_window(*by: str) -> WindowSpec:
    """Return a window ordered by ``period``, optionally partitioned by the given columns."""
    return Window.partitionBy(*by).orderBy("period")


def running_total(count_col: str | Column) -> Column:
    """Return the cumulative sum of a calendar count, up to and including the current period."""
    return F.sum(count_col).over(
        period_window().rowsBetween(Window.unboundedPreceding, 0)
    )


def lag_count(count_col: str | Column, periods: int = 1) -> Column:
    """Lag a count by ``periods`` on a gapless calendar, defaulting to 0 before its start."""
    return lag(count_col, periods, 0).over(period_window())


def count_by_period(
    df: DataFrame, by: Sequence[str] = (), **period_exprs: Column
) -> DataFrame:
    """Aggregate rows into a calendar, computing several counts in one pass.

    Each keyword argument names a count column and gives the period in which a row is counted, or
    null to exclude the row.
    """
    exploded = df.select(
        *by, posexplode(array(*period_exprs.values())).alias("kind", "period")
    )
    counts = [
        count_if(col("kind") == index).alias(name)
        for index, name in enumerate(period_exprs)
    ]
    return (
        exploded.filter(col("period").isNotNull()).groupBy(*by, "period").agg(*counts)
    )


def fill_gaps(
    calendar: DataFrame, by: Sequence[str] = (), until: Column | None = None
) -> DataFrame:
    """Fill missing periods with zero counts, extending the calendar through ``until`` if given."""
    count_cols = [name for name in calendar.columns if name not in (*by, "period")]
    period = col("period")
    gap_end = coalesce(
        lead(period).over(period_window(*by)) - 1, period if until is None else until
    )
    filled = calendar.withColumn("end", gap_end).withColumn(
        "filled", explode(sequence(period, "end"))
    )
    return filled.select(
        *by,
        col("filled").alias("period"),
        *[
            when(col("filled") == period, col(c)).otherwise(0).alias(c)
            for c in count_cols
        ],
    )


def trim_calendar(
    calendar: DataFrame, count_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Keep each group's periods from the first to the last in which ``count_col`` is positive."""
    full_window = period_window(*by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    nonempty_period = when(col(count_col) > 0, col("period"))
    in_range = col("period").between(
        F.min(nonempty_period).over(full_window),
        F.max(nonempty_period).over(full_window),
    )
    return calendar.withColumn("inside", in_range).filter("inside").drop("inside")


def with_exclusive_scan(
    df: DataFrame,
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    order: Sequence[str],
    block: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``earlier``: an aggregate over all preceding rows in the group, null for the first row.

    To avoid moving a whole group into one task, the prefix scan runs within blocks and carries
    forward only one total per block. ``df`` is read twice, so it should be materialized.

    Args:
        df: The input series.
        value: The expression to aggregate.
        aggregate: An aggregate function that can be reapplied to its own results, such as ``F.sum``.
        combine: A function that merges two non-null partial aggregates, such as ``operator.add``.
        order: Columns that order the rows of a group without ties.
        block: A coarser bucketing of that order, such as the hour of a timestamp.
        by: Non-null grouping columns.
    """

    def preceding_rows(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    bucketed = df.withColumn("block", block)
    block_totals = bucketed.groupBy(*by, "block").agg(aggregate(value).alias("total"))
    prior_blocks_agg = aggregate(col("total")).over(
        preceding_rows(Window.partitionBy(*by).orderBy("block"))
    )
    within_block_agg = aggregate(value).over(
        preceding_rows(Window.partitionBy(*by, "block").orderBy(*order))
    )
    return (
        bucketed.withColumn("within", within_block_agg)
        .join(
            block_totals.select(*by, "block", prior_blocks_agg.alias("carried")),
            [*by, "block"],
        )
        .select(
            *df.columns,
            coalesce(combine(col("carried"), col("within")), "within", "carried").alias(
                "earlier"
            ),
        )
    )
