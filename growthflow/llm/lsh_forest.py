"""Candidate pair generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the documents by their MinHash signature, read from a different offset, so documents
with a long common prefix end up close together. Leaf depth adapts to density: a document's prefix
is extended until at most ``leaf_size`` documents share it, and it is paired with those documents.
It is also paired with the next document in sort order, which connects the leaves of a dense region
(LSH bucket). This bounds the candidates per document, however many near duplicates it has.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    lead,
    length,
    lit,
    ltrim,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    xxhash64,
)

from growthflow.scratch import materialize

# Number of tree levels below the minimum depth. At one byte each, they fit in a positive long.
_LOWER_LEVELS = 7


@dataclass(frozen=True)
class Forest:
    """LSH forest configuration.

    Attributes:
        trees: Number of trees, each with its own sort order.
        min_depth: Minimum common prefix length for a candidate pair. Documents that share such a
            prefix form a region (LSH bucket).
        leaf_size: Maximum documents per leaf. All pairs within a leaf are compared.
        max_sorted: Approximate maximum number of documents sorted in one window partition. Larger
            regions are salted, with a different split in each tree.
    """

    trees: int = 32
    min_depth: int = 5
    leaf_size: int = 6
    max_sorted: int = 256

    @property
    def digits(self) -> int:
        """The signature length this forest requires."""
        return max(self.trees * self.min_depth, _LOWER_LEVELS)

    def miss_probability(self, similarity: float) -> float:
        """Upper-bound the probability that two sets of this Jaccard similarity share no region."""
        return (1 - similarity**self.min_depth) ** self.trees

    def regions(self, signatures: DataFrame) -> DataFrame:
        """Assign rows of ``doc_id``, ``n_shingles`` and ``signature`` to a region in every tree.

        Returns:
            One row per document and ``region``, excluding single-document regions, with the
            region's size as ``population`` and the document's ``path`` within it.
        """
        start = col("tree") * self.min_depth + 1
        region = xxhash64("tree", substring("ring", start, self.min_depth)).alias(
            "region"
        )
        path = substring("ring", start + self.min_depth, _LOWER_LEVELS).alias("path")
        assignments = (
            signatures.withColumn("ring", concat("signature", "signature"))
            .withColumn("tree", explode(sequence(lit(0), lit(self.trees - 1))))
            .select(region, "doc_id", "n_shingles", path)
        )
        region_sizes = assignments.groupBy("region").agg(count("*").alias("population"))
        collisions = assignments.join(
            materialize(region_sizes.filter(col("population") > 1)), "region"
        )
        return collisions.withColumn("path", conv(F.hex("path"), 16, 10).cast("long"))

    def neighbours(self, regions: DataFrame) -> DataFrame:
        """Return candidate pairs ``first`` and ``second``, without deduplication.

        ``first_size`` and ``second_size`` hold their shingle counts.
        """
        salt = pmod(
            xxhash64("region", "doc_id"), ceil(col("population") / self.max_sorted)
        )
        window = Window.partitionBy("region", salt).orderBy("path", xxhash64("doc_id"))
        entry = struct("doc_id", "n_shingles", "path")
        # A prefix shared with the document leaf_size rows ahead is too short to define a leaf.
        overflow_depth = _common_prefix_length(
            col("path"), lead("path", self.leaf_size).over(window)
        )
        next_entries = array(
            *[lead(entry, n).over(window) for n in range(1, self.leaf_size)]
        )
        with_lookahead = regions.withColumns(
            {"overfull": overflow_depth, "following": next_entries}
        )
        max_overflow_depth = F.max("overfull").over(
            window.rowsBetween(-self.leaf_size, 0)
        )
        leaves = with_lookahead.withColumn(
            "depth", coalesce(max_overflow_depth + 1, lit(0))
        )

        pairs = leaves.select("*", posexplode("following").alias("distance", "next"))
        same_leaf = _common_prefix_length(col("path"), col("next.path")) >= col("depth")
        is_candidate = col("next").isNotNull() & (same_leaf | (col("distance") == 0))
        return pairs.filter(is_candidate).select(
            col("doc_id").alias("first"),
            col("next.doc_id").alias("second"),
            col("n_shingles").alias("first_size"),
            col("next.n_shingles").alias("second_size"),
        )

    def crowds(self, regions: DataFrame) -> DataFrame:
        """Return ``region`` and ``doc_id`` for regions too large for all-pairs comparison."""
        limit = min(self.leaf_size, self.max_sorted)
        return regions.filter(col("population") > limit).select("region", "doc_id")


def _common_prefix_length(path: Column, other: Column) -> Column:
    """Return the number of leading bytes two paths have in common."""
    differing_digits = length(ltrim(F.hex(path.bitwiseXOR(other)), lit("0")))
    return _LOWER_LEVELS - ceil(differing_digits / 2)
