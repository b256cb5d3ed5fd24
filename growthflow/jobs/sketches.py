"""Incrementally maintain daily and monthly contributor sketches.

Sketches are mergeable, so each run reads only the events written since the previous run. Each row's
``as_of`` records the last event table commit it includes, which prevents double counting.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from growthflow.operators import estimates
from growthflow.reporting import Reporter, log_report
from growthflow.schemas import EVENTS, TableSpec
from growthflow.sinks.warehouse import Warehouse


def _build_sketch_spec(name: str, period_col: str) -> TableSpec:
    columns = {
        period_col: "date",
        "contributions": "bigint",
        "users": "binary",
        "as_of": "int",
    }
    return TableSpec(name, columns, key=(period_col,), revisable=True)


DAILY_SKETCHES = _build_sketch_spec("daily_sketches", "activity_day")
MONTHLY_SKETCHES = _build_sketch_spec("monthly_sketches", "activity_month")


def update_daily_sketches(
    warehouse: Warehouse, report: Reporter = log_report
) -> DataFrame:
    """Merge new events into the daily sketches and return the updated table."""
    union_agg = estimates.daily_union()
    return _update_sketches(
        warehouse, DAILY_SKETCHES, estimates.daily_sketches, union_agg, report
    )


def update_monthly_sketches(
    warehouse: Warehouse, report: Reporter = log_report
) -> DataFrame:
    """Merge new events into the monthly sketches and return the updated table."""
    union_agg = estimates.monthly_union()
    return _update_sketches(
        warehouse, MONTHLY_SKETCHES, estimates.monthly_sketches, union_agg, report
    )


def _update_sketches(
    warehouse: Warehouse,
    spec: TableSpec,
    build_sketches: Callable[[DataFrame], DataFrame],
    union_agg: Column,
    report: Reporter,
) -> DataFrame:
    events_table = warehouse.parquet_table(EVENTS)
    sketch_table = warehouse.parquet_table(spec)
    applied_commit = sketch_table.latest("as_of")
    latest_commit = events_table.last_commit()
    pending_df = (
        events_table.history()
        if applied_commit is None
        else events_table.written_after(applied_commit)
    )
    sketches_df = build_sketches(
        pending_df.filter(col("commit") <= latest_commit)
    ).withColumn("as_of", lit(latest_commit))
    if applied_commit is not None:
        combined_df = sketches_df.unionByName(sketch_table.read())
        merged_df = estimates.merge_sketches(
            combined_df, *spec.key, union_agg, F.max("as_of").alias("as_of")
        )
        sketches_df = merged_df.filter(col("as_of") > applied_commit)
    report(spec.name, {"written": sketch_table.upsert(sketches_df)})
    return sketch_table.read().drop("as_of")
