"""Dashboard datasets and CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv

from growthflow.jobs.export import SUMMARY_FILE, WINDOWS_FILE, export_dashboard
from growthflow.jobs.refresh import refresh_all
from growthflow.operators import dashboard
from growthflow.operators.growth import growth_summary
from growthflow.schemas import EVENTS, WINDOWS
from growthflow.scratch import create_scratch_dir
from growthflow.sinks.csv_file import read_lines
from growthflow.sinks.warehouse import Warehouse
from growthflow.sources.folder import read_table


def growth_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users per month and status for a diverging bar chart, with churn counts negated."""
    return dashboard.composition(growth_summary(read_table(spark, data_dir, EVENTS)))


def quick_ratio_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the monthly Quick Ratio with break-even and flag the months in which it crosses."""
    return dashboard.ratio_trend(growth_summary(read_table(spark, data_dir, EVENTS)))


def live_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last day of stored windows, so old outliers do not stretch the time axis."""
    return dashboard.latest_windows(read_table(spark, data_dir, WINDOWS))


def export_growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the monthly summary as CSV, and return the file's rows with their line numbers."""
    export_dir = create_scratch_dir(spark, "export")
    summary = growth_summary(read_table(spark, data_dir, EVENTS))
    export_dashboard(export_dir, summary=summary)
    schema = ", ".join(f"{name} {dtype}" for name, dtype in summary.dtypes)
    return (
        read_lines(spark, f"{export_dir}/{SUMMARY_FILE}")
        .filter(col("line_no") > 1)
        .select("line_no", from_csv("line", schema).alias("fields"))
        .select("line_no", "fields.*")
    )


def export_window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored windows as CSV, and return the file's lines."""
    export_dir = create_scratch_dir(spark, "export")
    export_dashboard(export_dir, windows=read_table(spark, data_dir, WINDOWS))
    return read_lines(spark, f"{export_dir}/{WINDOWS_FILE}")


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, ingest, backfill, classify and export in one run; return the monthly summary."""
    warehouse = Warehouse.temporary(spark, data_dir, EVENTS, WINDOWS)
    return refresh_all(data_dir, warehouse, warehouse.path("exports"))
