"""Storage layout for a deployment's tables and streaming checkpoints."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from growthflow.schemas import TableSpec
from growthflow.scratch import create_scratch_dir
from growthflow.sinks.jdbc_table import JdbcTable
from growthflow.sinks.keyed_table import KeyedTable
from growthflow.sinks.parquet_table import ParquetTable
from growthflow.sources.folder import table_path


@dataclass(frozen=True)
class Warehouse:
    """A directory of tables and streaming checkpoints, which must be restored together.

    Attributes:
        spark: The session that reads and writes the tables.
        root: The root directory, on storage accessible to all executors.
        bases: Paths of the Parquet data that seeds each table, keyed by table name.
        databases: JDBC options for tables stored in a database instead, keyed by table name.
    """

    spark: SparkSession
    root: str
    bases: Mapping[str, str] = field(default_factory=dict)
    databases: Mapping[str, Mapping[str, str]] = field(default_factory=dict, repr=False)

    @classmethod
    def temporary(
        cls, spark: SparkSession, data_dir: str, *seed_specs: TableSpec
    ) -> "Warehouse":
        """Create a warehouse for a single run, seeding the given tables from ``data_dir``."""
        bases = {spec.name: table_path(data_dir, spec) for spec in seed_specs}
        return cls(spark, create_scratch_dir(spark, "warehouse"), bases)

    def table(self, spec: TableSpec) -> KeyedTable:
        """Open a JDBC or Parquet table, creating it if it does not exist."""
        if spec.name in self.databases:
            return JdbcTable(self.spark, spec, self.databases[spec.name])
        return self.parquet_table(spec)

    def parquet_table(self, spec: TableSpec) -> ParquetTable:
        """Open a Parquet table, as required for upserts and streaming reads."""
        if spec.name in self.databases:
            raise ValueError(
                f"This job needs {spec.name} in Parquet, not in a database."
            )
        return ParquetTable(
            self.spark, spec, self.path(spec.name), self.bases.get(spec.name)
        )

    def path(self, name: str) -> str:
        """Return a table's directory."""
        return f"{self.root}/{name}"

    def progress(self, job: str) -> str:
        """Return a streaming job's checkpoint directory."""
        return f"{self.root}/progress/{job}"
