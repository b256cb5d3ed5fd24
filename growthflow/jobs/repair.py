"""Reconcile streaming windows against the deduplicated event table, which includes late events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from growthflow.operators.windows import reconcile_windows
from growthflow.reporting import Reporter, log_report
from growthflow.schemas import EVENTS, WINDOW_COUNTS, WINDOW_KEY, WINDOWS
from growthflow.scratch import materialize
from growthflow.sinks.warehouse import Warehouse


def repair_windows(warehouse: Warehouse, report: Reporter = log_report) -> DataFrame:
    """Upsert recomputed windows and return the table with the action taken for each row.

    Only missing or changed windows are written, so the others keep their ``computed_at``.
    """
    windows_table = warehouse.parquet_table(WINDOWS)
    plan_df = materialize(
        reconcile_windows(windows_table.read(), warehouse.table(EVENTS).read())
    )
    rows_written = windows_table.upsert(
        plan_df.filter(col("action").isin("inserted", "updated"))
    )
    report("window_repair", {"written": rows_written})
    return (
        windows_table.read()
        .drop(WINDOWS.stamp)
        .join(plan_df.drop(*WINDOW_COUNTS), list(WINDOW_KEY))
    )
