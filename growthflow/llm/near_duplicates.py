"""Exact and near-duplicate document detection with MinHash and an LSH forest.

1. Fingerprint each shingle set in a single pass over the texts. Identical sets are deduplicated to
   the smallest document id, so exact duplicates add no cost to the later steps.
2. Generate candidate pairs with the forest and verify each pair on its full shingle sets.
3. In an oversized region (LSH bucket), only neighbours in sort order are compared. If its documents
   still span multiple components, an exact similarity join finds the edges between those.

There are therefore no false-positive edges, and the components are those of all similar pairs that
share a region. With the default forest, a pair with a similarity of exactly 0.8 shares no region
with a probability of three in a million.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, min_by, struct

from growthflow.llm.components import connected_components
from growthflow.llm.lsh_forest import Forest
from growthflow.llm.minhash import fingerprint, shingle_set
from growthflow.llm.set_join import (
    confirm,
    find_cross_group_edges,
    filter_pairs_by_size,
)
from growthflow.operators.joins import join_lookup
from growthflow.scratch import materialize


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    forest: Forest = Forest(),
) -> DataFrame:
    """Assign every row of ``docs`` to a connected component of near duplicates.

    Two documents share an edge if the Jaccard similarity of their shingles is at least
    ``min_percent``. A text without words has no edges. Rows that share an id count as one document
    with the edges of all its texts. A row with a null id has no edges and is kept.

    Returns:
        ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component, possibly
        the document's own) and ``kept`` (whether ``doc_id`` equals ``component_id``).
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "Shingles need a word, and the similarity must be 1 to 100 percent."
        )
    fingerprint_col = fingerprint("text", shingle_words, forest.digits).alias("summary")
    fingerprints = materialize(
        docs.select("doc_id", fingerprint_col).select("doc_id", "summary.*")
    )
    eligible = fingerprints.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    representatives = materialize(
        eligible.groupBy("digest", "n_shingles", "signature").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
    )
    duplicate_digests = representatives.filter(col("copies") > 1).select(
        "digest", col("doc_id").alias("first")
    )
    exact_edges = join_lookup(
        eligible, duplicate_digests, ["digest"], ["doc_id"]
    ).select("doc_id", "first")

    similarity_edges = _build_similarity_edges(
        docs, representatives, shingle_words, min_percent, forest
    )
    labelled = _with_component(
        fingerprints, connected_components(similarity_edges.union(exact_edges))
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return labelled.select("doc_id", "n_shingles", "component_id", is_canonical)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    forest: Forest = Forest(),
) -> DataFrame:
    """Return the row with the smallest id in each component, breaking ties by smallest text."""
    components = find_near_duplicates(docs, shingle_words, min_percent, forest).dropna(
        subset="doc_id"
    )
    id_counts = components.groupBy("doc_id", "kept").count()
    duplicate_ids = id_counts.filter(~col("kept") | (col("count") > 1)).select(
        "doc_id", "kept"
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    flagged = join_lookup(
        rows, duplicate_ids, ["doc_id"], ["row.text"], keep_unmatched=True
    )
    rows_by_id = flagged.filter("kept").groupBy("doc_id")
    deduplicated = rows_by_id.agg(min_by("row", struct("row.text")).alias("row"))
    unique_rows = flagged.filter(col("kept").isNull())
    return unique_rows.select("row.*").union(deduplicated.select("row.*"))


def _build_similarity_edges(
    docs: DataFrame,
    representatives: DataFrame,
    shingle_words: int,
    min_percent: int,
    forest: Forest,
) -> DataFrame:
    """Return enough edges between distinct shingle sets to recover their connected components."""
    regions = materialize(forest.regions(representatives))
    pairs = materialize(filter_pairs_by_size(forest.neighbours(regions), min_percent))
    oversized_regions = forest.crowds(regions)

    paired_ids = pairs.select(explode(array("first", "second")).alias("doc_id"))
    candidate_ids = paired_ids.union(oversized_regions.select("doc_id")).distinct()
    texts = join_lookup(
        docs.select("doc_id", "text"), candidate_ids, ["doc_id"], ["text"]
    )
    sets = materialize(
        texts.select("doc_id", shingle_set("text", shingle_words).alias("shingles"))
    )
    components = connected_components(confirm(pairs, sets, min_percent))

    members = _with_component(oversized_regions, components).withColumnRenamed(
        "component_id", "group"
    )
    split_flags = members.groupBy("region").agg(
        (F.min("group") < F.max("group")).alias("divided")
    )
    split_members = join_lookup(
        members, split_flags.filter("divided"), ["region"], ["doc_id"]
    )
    groups = split_members.select("doc_id", "group").distinct()
    unresolved_sets = join_lookup(sets, groups, ["doc_id"], ["shingles"])
    return components.union(find_cross_group_edges(unresolved_sets, min_percent))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    lookup = components.toDF("doc_id", "component_id")
    joined = join_lookup(df, lookup, ["doc_id"], df.columns[:2], keep_unmatched=True)
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))
