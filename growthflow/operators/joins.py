"""Join a large, skewed DataFrame to a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
)

from growthflow.scratch import materialize, materialize_with_metrics

# Maximum estimated size at which a DataFrame is broadcast.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 48

# Skewed keys are salted so that each salt bucket holds at most 1 / _SHARES of all rows. Fewer than
# _SHARES keys can exceed that fraction, which bounds the broadcast list of skewed keys.
_SHARES = 10_000


def estimate_size_bytes(columns: Sequence[str]) -> Column:
    """Return an aggregate expression estimating the broadcast size of ``columns`` in bytes."""
    row_bytes = sum(
        coalesce(octet_length(col(c).cast("string")), lit(0)) for c in columns
    )
    return coalesce(F.sum(row_bytes + _ROW_OVERHEAD_BYTES), lit(0))


def can_broadcast(size_bytes: int) -> bool:
    """Return whether a size from :func:`estimate_size_bytes` is within the broadcast limit."""
    return size_bytes <= BROADCAST_LIMIT_BYTES


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    keep_unmatched: bool = False,
    size_bytes: int | None = None,
) -> DataFrame:
    """Join ``df``, which may be arbitrarily skewed, to a lookup table with few rows per key.

    The lookup table is broadcast if it is small enough. Otherwise ``df`` is scanned an extra time
    to find its skewed keys, which are salted: their rows are distributed across many tasks, and
    the matching lookup rows are replicated for each salt value.

    Args:
        df: The large side of the join.
        lookup: The lookup table. It is materialized and measured unless ``size_bytes`` is given.
        key: The join key columns, present on both sides.
        spread_by: Columns of ``df`` to hash for the salt, with high cardinality within a skewed key.
        keep_unmatched: Whether to use a left join instead of an inner join.
        size_bytes: The size of ``lookup``, if it has already been materialized and measured.
    """
    key, how = list(key), "left" if keep_unmatched else "inner"
    if size_bytes is None:
        lookup, metrics = materialize_with_metrics(
            lookup, size=estimate_size_bytes(lookup.columns)
        )
        size_bytes = metrics["size"]
    if can_broadcast(size_bytes):
        return df.join(broadcast(lookup), key, how)

    skewed_keys = broadcast(materialize(_find_skewed_keys(df, key)))
    num_salts = coalesce("salts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(skewed_keys, key, "left").withColumn("salt", salt).drop("salts")
        )

    salted_df = add_salt(df, pmod(F.hash(*spread_by), num_salts))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_lookup, [*key, "salt"], how).drop("salt")


def _find_skewed_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Return the keys that need salting, with the number of salt buckets in ``salts``."""
    counts = df.groupBy(key).count()
    num_salts = ceil(col("count") / counts.agg(F.sum("count")).scalar() * _SHARES)
    return counts.select(*key, num_salts.alias("salts")).filter(col("salts") > 1)
