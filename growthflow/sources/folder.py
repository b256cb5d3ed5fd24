"""Readers for a data directory, where each table is a file or directory named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from growthflow.schemas import TableSpec


def table_path(data_dir: str, spec: TableSpec) -> str:
    """Return a table's path within a data directory."""
    return f"{data_dir}/{spec.name}.parquet"


def parquet_relation(path: str) -> str:
    """Format a Parquet path as a SQL relation for a ``FROM`` clause."""
    return f"parquet.`{path.replace('`', '``')}`"


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table from a data directory with its declared schema."""
    return spark.read.schema(spec.ddl).parquet(table_path(data_dir, spec))


def stream_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Stream a table from a data directory; the first micro-batch includes all existing files."""
    return stream_log(spark, table_path(data_dir, spec), spec)


def stream_log(
    spark: SparkSession, path: str, spec: TableSpec, max_files: int | None = None
) -> DataFrame:
    """Stream a Parquet file or an append-only directory from the beginning.

    ``max_files`` limits the files per micro-batch. Files are processed oldest first, so they must
    have been written in log order.
    """
    reader = spark.readStream.schema(spec.ddl)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The file stream source rejects a single-file path but accepts a glob matching only that file.
    parent, sep, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{sep}{{{name}}}")
