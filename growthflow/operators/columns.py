"""Column helpers that avoid re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer


def with_column_no_pushdown(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown so filters reuse its value.

    The optimizer pushes a filter below a projection by inlining the projected expression, which
    would re-parse a message for each field in the predicate. It cannot push the filter below a
    generator, so the value is passed through a single-row generator.
    """
    return df.withColumn(name, expression).withColumn(name, explode_outer(array(name)))
