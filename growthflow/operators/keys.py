"""Key-based deduplication, semi joins and anti joins.

Lookups assume a batch that is small relative to the table. They first compute statistics on the
batch's keys, then read only the table files in that key range, and broadcast the keys if they are
small enough. Larger batches fall back to a shuffle join. A micro-batch's keys are pushed down to
the scan as ``IN`` predicates, so only the matching pages of a table sorted by key are read.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    lit,
    min_by,
    sort_array,
    struct,
)

from growthflow.operators.joins import can_broadcast, estimate_size_bytes
from growthflow.scratch import materialize_with_metrics

_MAX_LISTED_KEYS = 2048
KEYS_PER_LIST = 64


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: str | Column
) -> DataFrame:
    """Deduplicate by key, keeping the row with the smallest ``order_by`` value.

    Using an aggregate allows partial aggregation before the shuffle, so a heavily duplicated key
    shuffles only one row per task.
    """
    value_cols = [name for name in df.columns if name not in key]
    deduplicated = df.groupBy(*key).agg(
        min_by(struct(*value_cols), order_by).alias("first")
    )
    return deduplicated.select(
        *[name if name in key else f"first.{name}" for name in df.columns]
    )


@dataclass(frozen=True)
class Probe:
    """A batch and its key statistics, used for lookups in a large table.

    Attributes:
        rows: The batch.
        key: The lookup key columns.
        least: The minimum of the first key column. It is collected as a string so that timestamps
            are not affected by the driver's time zone.
        greatest: The maximum of the first key column, also as a string.
        size_bytes: The estimated total size of the keys, including duplicates.
        count: The number of rows.
    """

    rows: DataFrame
    key: list[str]
    least: str | None
    greatest: str | None
    size_bytes: int
    count: int

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str]) -> "Probe":
        """Create a probe from a DataFrame that is cheap to rescan, such as a cached one."""
        stat_exprs = [expr.alias(name) for name, expr in _key_stats(key).items()]
        return cls(df, list(key), **df.agg(*stat_exprs).first().asDict())

    @classmethod
    def materializing(cls, df: DataFrame, key: Sequence[str]) -> "Probe":
        """Create a probe by materializing ``df`` and computing its key statistics in one pass."""
        materialized, stats = materialize_with_metrics(df, **_key_stats(key))
        return cls(materialized, list(key), **stats)

    @property
    def is_empty(self) -> bool:
        """Whether the batch has no rows."""
        return self.count == 0

    @property
    def is_small(self) -> bool:
        """Whether the keys are small enough to broadcast."""
        return can_broadcast(self.size_bytes)

    def hits(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` whose key is in the batch."""
        keys = self.rows.select(self.key)
        lookup_keys = broadcast(keys) if self.is_small else keys.distinct()
        return table.filter(self._may_hit).join(lookup_keys, self.key, "left_semi")

    def misses(self, table: DataFrame, among: DataFrame | None = None) -> DataFrame:
        """Return the batch rows whose key is not in ``table``.

        If given, ``among`` is filtered instead and must be derived from the batch. Keys must be
        unique in ``table``, so that the matching rows are no larger than the batch.
        """
        existing_keys = table.select(self.key)
        existing_keys = (
            broadcast(self.hits(existing_keys))
            if self.is_small
            else existing_keys.filter(self._may_hit)
        )
        return (self.rows if among is None else among).join(
            existing_keys, self.key, "left_anti"
        )

    @cached_property
    def _may_hit(self) -> Column:
        """A predicate on the first key column that can be pushed down for data skipping."""
        col_name = self.key[0]
        data_type = self.rows.schema[self.key[0]].dataType.simpleString()
        if self.count > _MAX_LISTED_KEYS:
            return col(col_name).between(
                *[lit(bound).cast(data_type) for bound in (self.least, self.greatest)]
            )
        sorted_keys = (
            sort_array(collect_set(col_name))
            .cast("array<string>")
            .cast("array<binary>")
        )
        encoded_keys = self.rows.agg(sorted_keys).first()[0]
        literals = [
            f"CAST(string(X'{encoded.hex()}') AS {data_type})"
            for encoded in encoded_keys
        ]
        chunks = [
            literals[i : i + KEYS_PER_LIST]
            for i in range(0, len(literals), KEYS_PER_LIST)
        ]
        return F.expr(
            " OR ".join(
                [
                    "false",
                    *(f"`{col_name}` IN ({', '.join(chunk)})" for chunk in chunks),
                ]
            )
        )


def _key_stats(key: Sequence[str]) -> dict[str, Column]:
    return {
        "least": F.min(key[0]).cast("string"),
        "greatest": F.max(key[0]).cast("string"),
        "size_bytes": estimate_size_bytes(key),
        "count": F.count("*"),
    }
