"""Export the CSV files used by the dashboard."""

from pyspark.sql import DataFrame

from growthflow.reporting import Reporter, log_report
from growthflow.schemas import WINDOW_KEY
from growthflow.sinks.csv_file import write_csv_file

SUMMARY_FILE = "monthly_growth_summary.csv"
WINDOWS_FILE = "window_activity.csv"


def export_dashboard(
    export_dir: str,
    summary: DataFrame | None = None,
    windows: DataFrame | None = None,
    report: Reporter = log_report,
) -> None:
    """Write the monthly summary, the stored windows or both, overwriting previous exports."""
    exports = (
        (SUMMARY_FILE, summary, ["activity_month"]),
        (WINDOWS_FILE, windows, WINDOW_KEY),
    )
    for file_name, df, sort_cols in exports:
        if df is not None:
            report(
                file_name,
                {"written": write_csv_file(df, sort_cols, export_dir, file_name)},
            )
