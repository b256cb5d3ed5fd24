"""Base class for tables with a primary key, non-null columns and a write timestamp."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, raise_error

from growthflow.functions.times import to_timestamp_ntz
from growthflow.operators.keys import Probe
from growthflow.schemas import TableSpec
from growthflow.scratch import cached


class KeyedTable(ABC):
    """An append-only table that is created when first opened.

    Concurrent writes are safe as long as the jobs write disjoint keys, as is the case for live
    events and history placeholders.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table's current rows."""

    @abstractmethod
    def is_blank(self) -> bool:
        """Return whether the table is known to be empty, so key lookups can be skipped."""

    @abstractmethod
    def sql_relation(self) -> str:
        """Return a SQL relation for a ``FROM`` clause that reads the current rows at query time."""

    @abstractmethod
    def _write(self, df: DataFrame) -> int:
        """Append rows that exactly match the table schema and return the row count."""

    def keys(self) -> DataFrame:
        """Return the table's unique keys for lookups."""
        return self.read().select(*self.spec.key)

    def count(self) -> int:
        """Return the current row count."""
        return self.read().count()

    def append(self, df: DataFrame) -> int:
        """Append rows without checking for existing keys and return the number written."""
        return self._write(df.select(*map(self._stored_value, self.spec.columns)))

    def insert_absent(self, df: DataFrame, keys_from: DataFrame | None = None) -> int:
        """Insert rows whose key is not yet in the table and return the number inserted.

        ``df`` must be unique by key. Existing rows are never updated, so the call is idempotent.
        If ``df`` derives from an already cached batch, pass that batch as ``keys_from``
        to avoid caching both.
        """
        if self.is_blank():
            return self.append(df)
        with cached(df if keys_from is None else keys_from) as batch_df:
            probe = Probe.of(batch_df, self.spec.key)
            return (
                0
                if probe.is_empty
                else self.append(probe.misses(self.keys(), among=df))
            )

    def _no_rows(self) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS `{name}`"
            for name, dtype in self.spec.columns.items()
        ]
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")

    def _stored_value(self, name: str) -> Column:
        if name == self.spec.stamp:
            return to_timestamp_ntz(current_timestamp()).alias(name)
        value = col(name).cast(self.spec.columns[name])
        if name not in self.spec.optional:
            value = coalesce(
                value, raise_error(f"{self.spec.name}.{name} must not be null")
            )
        return value.alias(name)
