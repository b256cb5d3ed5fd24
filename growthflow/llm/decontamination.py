"""Detect benchmark contamination in documents using a prefix-filtered set join.

A window is a fixed-length sequence of consecutive words from a benchmark item; a shorter item forms
a single window. Words are runs of ASCII letters, digits and non-ASCII characters, with only A to Z
lowercased.

Each window is treated as a set of short shingles. A document that contains the window contains all
of them, so the prefix filter can join on any single shingle; the one that is rarest in the
documents is used. Each match gives a candidate start position. Length and position filters discard
candidates that do not fit in the document, and the remaining spans are compared with the windows
word for word. Shingle hashes only generate candidates, so collisions cannot cause false matches.

Only built-in DataFrame functions are used. Every document is tokenized once, and those with a
candidate are tokenized again. A fixed-size Bloom filter discards most shingles during the scan.
The benchmark itself is broadcast only if it is small enough.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    inline,
    least,
    lit,
    pmod,
    posexplode_outer,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from growthflow.llm.text import (
    covered_length,
    one_based_range,
    let,
    lower_ascii,
    extract_matches,
    text_or_empty,
)
from growthflow.operators.joins import join_lookup
from growthflow.scratch import materialize

# In Java, Alnum is ASCII only. This matches several times faster than a negated list of ranges.
_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"

# Number of 64-bit cells in the Bloom filter. The false positive rate reaches 1% at five million
# benchmark shingles; false positives cost time but do not affect the result.
_FILTER_CELLS = 1 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    shingle_words: int = 4,
) -> DataFrame:
    """Report the overlap between each row of ``docs`` and the benchmark items.

    Each row is evaluated on its own text, so duplicate rows and rows with null or duplicate ids all
    get a result. Null and empty texts have no words. An item without words has no windows, and an
    item with a null id counts towards ``n_hit`` but is omitted from ``item_ids``. Benchmark rows
    with the same ``item_id`` are treated as one item.

    Args:
        docs: The documents to check.
        benchmark: Benchmark items, with columns ``item_id`` and ``text``.
        window_words: The window length in words.
        min_percent: The minimum percentage of matched words for a document with at least one match
            to be flagged as contaminated.
        shingle_words: The shingle length in words. Affects performance only.

    Returns:
        ``doc_id``; ``n_words``; ``n_hit``, the number of words covered by a matching window;
        ``item_ids``, the ids of the matching items as sorted strings; ``spans``, the sorted
        matches as ``start`` and ``stop`` word positions; ``contaminated``; and ``text_hash``,
        which distinguishes rows with the same id.
    """
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    shingles = _explode_window_shingles(windows, shingle_words)
    doc_shingles = materialize(_find_shingle_occurrences(docs, shingles))
    occurrences = doc_shingles.filter("known")
    candidates = _find_candidate_spans(
        occurrences, _build_prefix_index(shingles, occurrences)
    )
    hits = _verify_candidate_spans(docs, candidates, windows)

    doc_hits = (
        doc_shingles.filter("opens")
        .select("document", "n_words")
        .join(hits, "document", "left")
    )
    spans = coalesce("spans", array())
    coverage = doc_hits.withColumns({"n_hit": covered_length(spans), "spans": spans})
    n_words, n_hit = col("n_words"), col("n_hit")
    return coverage.select(
        "document.doc_id",
        n_words.cast("long"),
        n_hit,
        coalesce("item_ids", array()).alias("item_ids"),
        "spans",
        ((n_hit > 0) & (100 * n_hit >= min_percent * n_words.cast("long"))).alias(
            "contaminated"
        ),
        "document.text_hash",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated."""
    report = find_contamination(docs, benchmark, **options).filter("contaminated")
    flagged = report.select(
        struct("doc_id", "text_hash").alias("document"), "contaminated"
    )
    keyed = docs.select(_document_key(), struct("*").alias("row"))
    joined = join_lookup(
        keyed, flagged.distinct(), ["document"], ["document"], keep_unmatched=True
    )
    return joined.filter(col("contaminated").isNull()).select("row.*")


def _document_key() -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("document")


def _tokenize_text() -> Column:
    return extract_matches(lower_ascii(text_or_empty()), _WORD_PATTERN)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct space-joined ``window`` with the ``item_ids`` that contain it."""

    def build_windows(words: Column) -> Column:
        length = least(size(words), lit(window_words))
        starts = one_based_range(when(length > 0, size(words) - length + 1))
        return transform(
            starts, lambda start: array_join(F.slice(words, start, length), " ")
        )

    item_id = col("item_id").cast("string")
    windows = benchmark.select(
        item_id, explode(let(_tokenize_text(), build_windows)).alias("window")
    )
    return windows.groupBy("window").agg(collect_set("item_id").alias("item_ids"))


def _explode_shingle_hashes(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per hashed ``shingle`` of ``size`` words, with ``position``.

    A row with too few words yields one row in which both are null. Hashing after the explode uses
    code generation, which a ``transform`` lambda does not. The generated code also passes ``words``
    along without copying it, so the column must be dropped here, before any shuffle or write.
    """
    starts = one_based_range(size("words") - col("size") + 1)
    exploded = df.select("*", posexplode_outer(starts).alias("position", "start"))
    shingle = when(
        col("start").isNotNull(), xxhash64(F.slice("words", "start", "size"))
    )
    return exploded.withColumn("shingle", shingle).drop("words", "start")


def _explode_window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Explode windows into ``shingle`` and ``offset`` rows; a short window is a single shingle."""
    words = split("window", " ")
    tokenized = windows.select(
        "window", words.alias("words"), size(words).alias("length")
    )
    with_size = tokenized.withColumn("size", least("length", lit(shingle_words)))
    return _explode_shingle_hashes(with_size).withColumnRenamed("position", "offset")


def _find_shingle_occurrences(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Find the ``position`` of each document shingle that passes the Bloom filter (``known``).

    The first row of each document (``opens``) is always kept, so every document is in the result.
    """
    sizes = sorted(shingles.agg(collect_set("size")).first()[0]) or [1]
    tokenized = docs.select(_document_key(), _tokenize_text().alias("words"))
    with_word_count = tokenized.withColumn("n_words", size("words"))
    with_size = with_word_count.withColumn("size", explode(lit(sizes)))
    flagged = _flag_known_shingles(_explode_shingle_hashes(with_size), shingles)
    is_first = (col("size") == sizes[0]) & (coalesce("position", lit(0)) == 0)
    return (
        flagged.withColumn("opens", is_first)
        .filter(col("known") | col("opens"))
        .drop("size")
    )


def _flag_known_shingles(df: DataFrame, shingles: DataFrame) -> DataFrame:
    """Add a ``known`` flag by probing a Bloom filter of ``shingles``; false positives can occur."""
    cell = pmod("shingle", lit(_FILTER_CELLS))
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft", lit(1).cast("long"), shiftright("shingle", n).cast("int")
        )
        for n in (40, 46, 52)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = shingles.groupBy(cell.alias("cell")).agg(bit_or(mask).alias("bits"))
    probed = df.withColumn("cell", cell).join(broadcast(bloom_filter), "cell", "left")
    return probed.withColumn("known", col("bits").bitwiseAND(mask) == mask).drop(
        "cell", "bits"
    )


def _build_prefix_index(shingles: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Select the rarest shingle of each window, deduplicated by shingle, offset and length."""
    with_counts = join_lookup(
        shingles, occurrences.groupBy("shingle").count(), ["shingle"], ["window"], True
    )
    sort_key = struct(coalesce("count", lit(0)), "shingle", "offset", "length")
    rarest = with_counts.groupBy("window").agg(F.min(sort_key).alias("rarest"))
    return rarest.select("rarest.shingle", "rarest.offset", "rarest.length").distinct()


def _find_candidate_spans(occurrences: DataFrame, prefix_index: DataFrame) -> DataFrame:
    """Collect the ``spans`` that may match a window, omitting documents without candidates."""
    joined = join_lookup(occurrences, prefix_index, ["shingle"], ["document"])
    start = col("position") - col("offset")
    long_enough = col("length") <= col("n_words")
    in_bounds = start.between(0, col("n_words") - col("length"))
    span = struct(start.alias("start"), (start + col("length")).alias("stop"))
    candidates = joined.filter(long_enough & in_bounds)
    return candidates.groupBy("document").agg(collect_set(span).alias("spans"))


def _verify_candidate_spans(
    docs: DataFrame, candidates: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return the exactly matching ``spans`` and ``item_ids`` for each document with a match."""

    def extract_passages(words: Column) -> Column:
        def extract_passage(span: Column) -> Column:
            span_words = F.slice(words, span["start"] + 1, span["stop"] - span["start"])
            return struct(
                span.alias("span"), array_join(span_words, " ").alias("window")
            )

        return transform("spans", extract_passage)

    candidate_docs = join_lookup(
        docs.select(_document_key(), "text"), candidates, ["document"], ["document"]
    )
    passages = candidate_docs.select(
        "document", inline(let(_tokenize_text(), extract_passages))
    )
    item_ids = array_distinct(flatten(collect_set("item_ids")))
    return (
        join_lookup(passages, windows, ["window"], ["document"])
        .groupBy("document")
        .agg(
            sort_array(collect_set("span")).alias("spans"),
            sort_array(item_ids).alias("item_ids"),
        )
    )
