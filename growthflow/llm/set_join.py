"""Exact Jaccard similarity joins on sets, stored as rows of ``doc_id`` and a ``shingles`` array."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from growthflow.operators.joins import join_lookup
from growthflow.operators.keys import first_per_key
from growthflow.scratch import materialize

_PAIR_SIDES = ("first", "second")


def filter_pairs_by_size(pairs: DataFrame, min_percent: int) -> DataFrame:
    """Return distinct pairs whose ``first_size`` and ``second_size`` can meet the threshold."""
    size_cols = ("first_size", "second_size")
    sizes_compatible = 100 * least(*size_cols) >= min_percent * greatest(*size_cols)
    ordered_ids = least(*_PAIR_SIDES).alias("first"), greatest(*_PAIR_SIDES).alias(
        "second"
    )
    return (
        pairs.filter(sizes_compatible & (col("first") != col("second")))
        .select(*ordered_ids)
        .distinct()
    )


def confirm(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the pairs whose full ``first`` and ``second`` sets meet the Jaccard threshold."""
    with_sets = pairs
    for side in ("first", "second"):
        with_sets = with_sets.join(
            sets.select("doc_id", "shingles").toDF(side, f"{side}_set"), side
        )
    overlap = F.size(array_intersect("first_set", "second_set"))
    is_similar = _meets_jaccard_threshold(
        overlap, F.size("first_set"), F.size("second_set"), min_percent
    )
    return with_sets.filter(is_similar).select(*pairs.columns)


def find_cross_group_edges(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return enough similar pairs to connect the same ``group`` values as an all-pairs join.

    Shingles found in only one group cannot link groups and are dropped. The rest of each set is
    sorted rarest first for prefix filtering: two similar sets must share a shingle in their
    prefixes (Bayardo et al., 2007). A passage common to many sets therefore only pairs those that
    contain little else.

    The group with the most occurrences of a shingle is its owner and never probes for it, which
    avoids a self-join of a very large group. Other sets are first compared only with the owner's
    representative, the set whose shared shingles most outnumber its unshared ones. A group that
    matches the representative is merged into the owner, and only the remainder is joined in full.
    """
    prefixes = materialize(_build_prefix_index(sets, min_percent))
    is_owner = col("group") == col("owner")
    sort_key = struct(col("size") - 2 * col("n_shared"), "doc_id")
    representatives = materialize(
        first_per_key(prefixes.filter(is_owner), ["shingle"], sort_key)
    )
    matches = _join_prefixes(prefixes.filter(~is_owner), representatives, min_percent)
    candidates = matches.select(*_PAIR_SIDES, "a.group", "a.owner").distinct()
    owner_edges = materialize(confirm(candidates, sets, min_percent))

    merged_groups = owner_edges.select(
        "group", "owner", col("owner").alias("merged")
    ).distinct()
    with_merges = join_lookup(
        prefixes, merged_groups, ["group", "owner"], ["doc_id"], keep_unmatched=True
    )
    regrouped = with_merges.withColumn("group", coalesce("merged", "group"))
    is_canonical_order = (col("b.group") == col("b.owner")) | (
        col("a.group") < col("b.group")
    )
    pairs = (
        _join_prefixes(regrouped.filter(~is_owner), regrouped, min_percent)
        .filter(is_canonical_order)
        .select(*_PAIR_SIDES)
    )
    return owner_edges.select(*_PAIR_SIDES).union(
        confirm(pairs.distinct(), sets, min_percent)
    )


def _build_prefix_index(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return one row per ``shingle`` in each set's prefix, with the shingle's ``owner`` group.

    ``left`` counts the set's shared shingles from that position onwards.
    """
    size = F.size("shingles").cast("long").alias("size")
    set_hash = xxhash64("shingles").alias("variant")
    with_metadata = sets.select("doc_id", "group", size, set_hash, "shingles")
    postings = with_metadata.withColumn("shingle", explode("shingles")).drop("shingles")
    group_counts = postings.groupBy("shingle", "group").count()
    shingle_stats = group_counts.groupBy("shingle").agg(
        count("*").alias("groups"),
        F.sum("count").alias("frequency"),
        F.max(struct("count", "group"))["group"].alias("owner"),
    )
    shared_shingles = materialize(
        shingle_stats.filter(col("groups") > 1).drop("groups")
    )

    rarest_first = sort_array(collect_set(struct("frequency", "shingle", "owner")))
    by_set = postings.join(shared_shingles, "shingle").groupBy(
        "doc_id", "variant", "group", "size"
    )
    sorted_sets = by_set.agg(rarest_first.alias("shared")).withColumn(
        "n_shared", F.size("shared")
    )
    max_mismatches = col("n_shared") - ceil(col("size") * min_percent / 100)
    prefix = F.slice("shared", 1, greatest(max_mismatches + 1, lit(0)).cast("int"))
    entries = sorted_sets.select("*", posexplode(prefix).alias("place", "entry"))
    n_remaining = (col("n_shared") - col("place")).alias("left")
    return entries.select(
        "entry.*", "doc_id", "group", "size", "n_shared", n_remaining
    ).drop("frequency")


def _join_prefixes(probes: DataFrame, index: DataFrame, min_percent: int) -> DataFrame:
    """Join prefixes as ``a`` and ``b``, pruning pairs with too few remaining shingles to match."""
    max_overlap = least("a.left", "b.left")
    matches = probes.alias("a").join(index.alias("b"), "shingle")
    candidates = matches.filter(
        _meets_jaccard_threshold(max_overlap, col("a.size"), col("b.size"), min_percent)
    )
    return candidates.withColumns({"first": col("a.doc_id"), "second": col("b.doc_id")})


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, min_percent: int
) -> Column:
    """Check overlap / (size + other_size - overlap) >= min_percent / 100 in integer arithmetic."""
    total_size = size.cast("long") + other_size
    return (100 + min_percent) * overlap.cast("long") >= min_percent * total_size
