"""Mergeable aggregates: HyperLogLog sketches of logins and bitmasks of small integers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

# A HyperLogLog sketch has 2 ** precision buckets: 12 gives 1.6% standard error in at most 4 KB.
LIVE_PRECISION = 12


def login_hash(login_col: str = "actor_login") -> Column:
    """Hash non-null logins for use in sketches, which would otherwise ignore empty strings."""
    return when(col(login_col).isNotNull(), xxhash64(login_col))


def login_sketch(precision: int = LIVE_PRECISION) -> Column:
    """Aggregate the non-null logins into a HyperLogLog sketch."""
    return hll_sketch_agg(login_hash(), precision)


def approx_distinct_logins() -> Column:
    """Estimate the distinct count of non-null logins, as stored by the streaming windows."""
    return hll_sketch_estimate(login_sketch())


def bitmask_agg(bit_index: Column) -> Column:
    """Aggregate integers from 0 to 63 into a 64-bit mask; out-of-range values wrap around.

    Counting the set bits gives a distinct count without an extra shuffle.
    """
    bit = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    return zeroifnull(bit_or(bit))
