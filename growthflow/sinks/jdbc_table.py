"""A keyed table in a relational database."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from growthflow.schemas import TableSpec
from growthflow.scratch import cached
from growthflow.sinks.keyed_table import KeyedTable


class JdbcTable(KeyedTable):
    """A database table accessed through Spark's JDBC data source.

    ``options`` requires ``url`` and may set ``dbtable``, credentials, ``numPartitions``, etc.
    Spark creates a missing table without constraints. Create it beforehand with its primary
    key so that the database also rejects duplicates from task retries.
    Lookups use key range predicates, so string keys need a collation that sorts by code point.

    Reads use a single partition unless the ``splitAt`` option lists partition boundaries as
    ascending, comma-separated values of the first key column. Each range is then read by one task.
    """

    def __init__(
        self, spark: SparkSession, spec: TableSpec, options: Mapping[str, str]
    ) -> None:
        super().__init__(spark, spec)
        self._options = {"dbtable": spec.name, "preferTimestampNTZ": "true", **options}
        self._splits = [
            value for value in self._options.pop("splitAt", "").split(",") if value
        ]
        self._save(self._no_rows(), mode="ignore")

    def read(self) -> DataFrame:
        remaining_df = self.spark.read.load(format="jdbc", **self._options).select(
            *self.spec.columns
        )
        range_dfs = []
        for bound in self._splits:
            below_bound = col(self.spec.key[0]) < lit(bound).cast(
                self.spec.columns[self.spec.key[0]]
            )
            range_dfs.append(remaining_df.filter(below_bound))
            remaining_df = remaining_df.filter(~below_bound)
        return reduce(DataFrame.union, [*range_dfs, remaining_df])

    def is_blank(self) -> bool:
        return False

    def sql_relation(self) -> str:
        view = f"jdbc_{self.spec.name}"
        self.read().createOrReplaceTempView(view)
        return view

    def _write(self, df: DataFrame) -> int:
        with cached(df):
            row_count = df.count()
            if row_count:
                self._save(df, mode="append")
        return row_count

    def _save(self, df: DataFrame, mode: str) -> None:
        df.write.save(format="jdbc", mode=mode, **self._options)
