"""Reader for CSV files of historical monthly user activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from growthflow.schemas import HISTORY

_FIELD_PATTERN = '(?:(?:"[^"]*+")++|[^",]*+)'
_ROW_PATTERN = f"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+$"


def read_history_csv(
    spark: SparkSession, path: str, multiline: bool | None = None
) -> DataFrame:
    """Read ``user_id`` and ``activity_month`` as untrimmed strings from CSV files with a header.

    Columns are selected by name, extra columns are ignored, and mismatched headers fail the read.
    Files are splittable unless a quoted field spans lines, which a reader cannot detect from the
    middle of a file. If ``multiline`` is ``None``, a parallel scan of the lines detects this first.
    """
    if multiline is None:
        multiline = (
            spark.read.text(path).filter(~col("value").rlike(_ROW_PATTERN)).count() > 0
        )
    df = spark.read.csv(
        path, header=True, enforceSchema=False, escape='"', multiLine=multiline
    )
    return df.select(*HISTORY.columns)
