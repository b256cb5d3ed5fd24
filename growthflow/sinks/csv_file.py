"""Single-file CSV exports for tools that only accept uploads.

Each file is written and read by a single task. Use this only for small tables bounded by the
number of time periods, such as one row per month or per window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import col, count, monotonically_increasing_id, row_number

from growthflow.files import Folder
from growthflow.functions.times import format_timestamp


def write_csv_file(
    df: DataFrame, sort_cols: Sequence[str], output_dir: str, filename: str
) -> int:
    """Write sorted rows with a header to ``output_dir/filename`` and return the row count.

    Creates the directory if needed. An existing file is replaced only once the new one is complete.
    """
    spark = df.sparkSession
    observation = Observation()
    output_cols = [
        (
            format_timestamp(col(column)).alias(column)
            if dtype == "timestamp_ntz"
            else col(column)
        )
        for column, dtype in df.dtypes
    ]
    sorted_df = df.repartition(1).sortWithinPartitions(*sort_cols).select(*output_cols)
    target = Folder(spark, output_dir)
    with target.staging() as staging_dir:
        observed_df = sorted_df.observe(observation, count("*").alias("rows"))
        observed_df.write.option("maxRecordsPerFile", 0).csv(
            staging_dir, header=True, escape='"'
        )
        part_file = Folder(spark, staging_dir).last("part-*")
        target.publish_file(f"{staging_dir}/{part_file}", filename)
    return observation.get["rows"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported file into the columns ``line_no`` (1-based) and ``line``."""
    lines_df = spark.read.text(path).select(
        col("value").alias("line"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
    )
    line_no = row_number().over(Window.orderBy("block", "position"))
    return lines_df.select(line_no.cast("bigint").alias("line_no"), "line")
