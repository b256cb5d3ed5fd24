"""Streaming source for API pages that a poller writes to a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract

from growthflow.functions.times import to_timestamp_ntz
from growthflow.schemas import STATUS_OK

_FILENAME_PATTERN = r"^([0-9]+)\.json$"


def stream_page_files(
    spark: SparkSession, landing_dir: str, polled_repo: str
) -> DataFrame:
    """Stream ``POLL_ID.json`` files, each containing a full response body, as poll records.

    A file must be complete when it appears, so write it under a temporary name and then rename it.
    A name with only a numeric prefix yields a null ``poll_id``, and the publisher quarantines it.
    """
    files_df = spark.readStream.text(
        landing_dir, wholetext=True, pathGlobFilter="[0-9]*.json"
    )
    return files_df.select(
        regexp_extract("_metadata.file_name", _FILENAME_PATTERN, 1)
        .try_cast("bigint")
        .alias("poll_id"),
        "_metadata.file_name",
        lit(polled_repo).alias("polled_repo"),
        to_timestamp_ntz(col("_metadata.file_modification_time")).alias("polled_at"),
        lit(STATUS_OK).alias("status_code"),
        col("value").alias("body"),
    )
