"""URL filtering using allowlist and blocklist rules, falling back to mined association rules.

A listed rule specifies a host and a path prefix. A mined rule specifies a set of tokens, such as
``host:cheap`` and ``host:pills``, that predicts "block" with high confidence in labelled URLs.
Both kinds are matched by equi-joins on an inverted index, so the cost per URL does not depend on
the number of non-matching rules. Only DataFrame functions and Spark's FP-growth are used.
"""

import math
from collections.abc import Iterable, Iterator

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    bit_get,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    forall,
    format_string,
    get,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    sequence,
    sha1,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    unhex,
    when,
    xxhash64,
)

from growthflow.llm.text import let, lower_ascii, extract_matches, text_or_empty
from growthflow.operators.columns import with_column_no_pushdown
from growthflow.operators.joins import join_lookup
from growthflow.scratch import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = r"\p{L}+"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text after the first ``://``, up to ``/``, ``?`` or ``#``."""
    return lower_ascii(regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Return the path, up to ``?`` or ``#``. Host and path are empty for null or without ``://``."""
    return regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, 2)


def tokenize_url(url: Column) -> Column:
    """Return a URL's distinct alphabetic tokens, prefixed by component: host, path or query."""

    def extract_tokens(group: int, prefix: str) -> Column:
        part = lower(regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, group))
        return transform(
            extract_matches(part, _TOKEN_PATTERN),
            lambda token: concat(lit(prefix), token),
        )

    return array_distinct(
        concat(
            extract_tokens(1, "host:"),
            extract_tokens(2, "path:"),
            extract_tokens(3, "query:"),
        )
    )


def create_listed_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a small rule table for :func:`classify_urls` from (verdict, host, path) tuples."""
    rows = array(*[struct(*map(lit, rule)) for rule in rules])
    typed = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(0, 1, 1, 1).select(inline(typed))


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.01,
    min_count: int = 3,
    min_confidence: float = 0.9,
    max_tokens: int = 3,
    basket_size: int = 8,
) -> DataFrame:
    """Mine association rules whose token sets predict a block verdict.

    Args:
        labelled: ``url`` and ``verdict``. Rows are deduplicated, a URL with both verdicts counts
            once under each, and rows with any other verdict are ignored.
        min_support: Minimum fraction of blocked URLs that a rule must match.
        min_count: Minimum number of blocked URLs that a rule must match.
        min_confidence: Minimum fraction of a rule's matching URLs that must be blocked.
        max_tokens: Maximum number of tokens in a rule.
        basket_size: Maximum basket size for FP-growth, which enumerates all subsets of a frequent
            basket. Longer baskets are mined level by level. This affects only performance.

    Returns:
        ``tokens`` (rarest first), ``support`` (blocked URL count) and ``confidence``. A rule is
        pruned if a proper subset of it is also a rule. The result is empty if no URL is blocked.
    """
    valid = labelled.filter(col("verdict").isin(ALLOW, BLOCK))
    is_blocked = (col("verdict") == BLOCK).alias("blocked")
    urls, metrics = materialize_with_metrics(
        valid.select(_url_key(), "url", is_blocked).distinct(),
        blocked=count_if("blocked"),
    )
    support_threshold = max(min_count, math.ceil(min_support * metrics["blocked"]), 1)
    postings = urls.withColumn("token", explode(tokenize_url(col("url")))).drop("url")
    # Tokens are equivalent if they occur in the same URLs, detected by a 128-bit fingerprint.
    hashes = xxhash64("address", "blocked"), xxhash64("blocked", "address")
    token_stats = _compute_rule_metrics(
        postings, "token", array(*map(bit_xor, hashes)).alias("occurrences")
    )
    frequent = materialize(token_stats.filter(col("support") >= support_threshold))
    is_confident = col("confidence") >= min_confidence
    single_token_rules = frequent.filter(is_confident).select(
        array("token").alias("tokens"), "support", "confidence"
    )

    # Longer rules never contain a single-token rule or two equivalent tokens, so mine only one
    # representative per equivalence class.
    item = format_string("%019d %s", "addresses", "token")
    representative = (
        F.min(item).over(Window.partitionBy("addresses", "occurrences")).alias("leader")
    )
    weak_tokens = materialize(
        frequent.filter(~is_confident).select(
            "token", item.alias("item"), representative
        )
    )
    representatives = weak_tokens.filter(col("item") == col("leader")).drop("leader")
    items = join_lookup(
        postings.filter("blocked"), representatives, ["token"], ["address"]
    )
    baskets = items.groupBy("address").agg(
        sort_array(collect_list("item")).alias("items")
    )

    candidates = _mine_candidate_itemsets(
        baskets, support_threshold, max_tokens, basket_size
    ).select(_tokens_by_frequency())
    rule_stats = _compute_rule_metrics(
        _match_mined(urls, materialize(candidates)), "tokens"
    )
    strong_rules = materialize(
        rule_stats.filter((col("support") >= support_threshold) & is_confident).drop(
            "addresses"
        )
    )
    rules = single_token_rules.unionByName(
        _expand_equivalent_tokens(
            _prune_redundant_rules(strong_rules), weak_tokens, max_tokens
        )
    )
    return materialize(rules.filter(F.size("tokens") <= max_tokens))


def classify_urls(
    pages: DataFrame,
    listed_rules: DataFrame,
    mined_rules: DataFrame,
    id_column: str = "page_id",
) -> DataFrame:
    """Assign a verdict to every row of ``pages``, including duplicates and rows with a null id.

    A listed rule (``verdict``, ``host``, ``path``) matches its host and all subdomains if its path
    is a prefix of the URL's path. The longest match takes precedence, and ties resolve to block.
    Rules containing nulls are ignored. If none matches, any matching rule from :func:`mine_rules`
    blocks the URL. All other URLs are allowed, including null, empty and malformed ones.

    Returns:
        The id, ``host``, ``path``, the listed ``rule`` as host and path or null, ``verdict``, and
        the highest-confidence matching ``mined_rule`` with its ``confidence``, or nulls.
    """
    urls = pages.select(col(id_column).alias("id"), _url_key(), "url")
    rule_name = array_join(sort_array("tokens"), " & ").alias("name")
    mined_rule = struct("confidence", rule_name).alias("mined")
    mined_matches = _match_mined(urls, mined_rules).select("id", "address", mined_rule)
    combined = urls.withColumn("copy", lit(1))
    for matches in (_match_listed(urls, listed_rules), mined_matches):
        combined = combined.unionByName(matches, allowMissingColumns=True)
    max_exprs = [F.max(column).alias(column) for column in ("url", "listed", "mined")]
    best_matches = combined.groupBy("id", "address").agg(
        F.sum("copy").alias("copies"), *max_exprs
    )
    fallback_verdict = when(col("mined").isNull(), ALLOW).otherwise(BLOCK)
    return best_matches.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        col("id").alias(id_column),
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
        col("listed.name").alias("rule"),
        coalesce("listed.verdict", fallback_verdict).alias("verdict"),
        col("mined.name").alias("mined_rule"),
        "mined.confidence",
    )


def _compute_rule_metrics(
    postings: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    return postings.groupBy(key).agg(
        count("*").alias("addresses"),
        count_if("blocked").alias("support"),
        (count_if("blocked") / count("*")).alias("confidence"),
        *extra_aggs,
    )


def _mine_candidate_itemsets(
    baskets: DataFrame, min_count: int, max_tokens: int, basket_size: int
) -> DataFrame:
    """Return a superset of the itemsets of size 2 to ``max_tokens`` with ``min_count`` support.

    An itemset below the thresholds for both short and long baskets cannot reach ``min_count``.
    """
    is_long = F.size("items") > basket_size
    baskets, counts = materialize_with_metrics(
        baskets, long=count_if(is_long), short=count_if(~is_long)
    )
    long_threshold = min(counts["long"], min_count // 2) + 1
    short_threshold = min_count + 1 - long_threshold
    min_support = min(1.0, (short_threshold - 0.5) / max(counts["short"], 1))
    itemsets = (
        FPGrowth(minSupport=min_support)
        .fit(baskets.filter(~is_long).select("items"))
        .freqItemsets
    )
    candidates = itemsets.select(sort_array("items").alias("items"))
    if counts["long"] >= long_threshold:
        for level in _iter_frequent_itemsets(
            baskets.filter(is_long), long_threshold, max_tokens
        ):
            candidates = candidates.union(level)
    return candidates.filter(F.size("items").between(2, max_tokens)).distinct()


def _iter_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_tokens: int
) -> Iterator[DataFrame]:
    """Yield frequent itemsets by increasing size, extending frequent prefixes with a later item."""
    prefixes = baskets.select(
        "address", _empty_itemset().alias("items"), col("items").alias("rest")
    )
    for size in range(1, max_tokens + 1):
        extended = prefixes.select("*", posexplode("rest")).select(
            "address",
            array_append("items", col("col")).alias("items"),
            F.slice("rest", col("pos") + 2, F.size("rest")).alias("rest"),
        )
        counts = extended.groupBy("items").count()
        frequent = materialize(counts.filter(col("count") >= min_count).select("items"))
        yield frequent
        if size < max_tokens:
            prefixes = join_lookup(extended, frequent, ["items"], ["address"])


def _expand_equivalent_tokens(
    rules: DataFrame, weak_tokens: DataFrame, max_tokens: int
) -> DataFrame:
    """Expand rules over representative tokens into every combination of equivalent tokens."""
    equivalents = weak_tokens.select(
        substring_index("leader", " ", -1).alias("token"), "item"
    )
    rules = rules.withColumn("items", _empty_itemset())
    for position in range(max_tokens):
        expanded = rules.withColumn("token", get("tokens", position)).join(
            equivalents, "token", "left"
        )
        items = array_compact(array_append("items", col("item")))
        rules = expanded.withColumn("items", items).drop("item")
    return rules.select(_tokens_by_frequency(), "support", "confidence")


def _empty_itemset() -> Column:
    return array().cast("array<string>")


def _tokens_by_frequency() -> Column:
    """Extract ``tokens`` from ``items``, rarest first. Items sort by their frequency prefix."""
    tokens = transform(sort_array("items"), lambda item: substring_index(item, " ", -1))
    return tokens.alias("tokens")


def _url_key() -> Column:
    """Hash the URL to a short key, to avoid copying a long URL for each of its tokens."""
    return unhex(sha1(text_or_empty("url"))).alias("address")


def _match_mined(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join URLs to their matching mined rules. Each rule is indexed by its first token only.

    Regardless of how many URLs were mined, the rules use at most ``1 / min_support`` times as many
    distinct tokens as the average blocked URL.
    """
    rule_tokens = rules.select(explode("tokens")).agg(collect_set("col")).first()[0]
    relevant_tokens = F.filter(
        tokenize_url(col("url")), lambda token: token.isin(rule_tokens)
    )
    postings = with_column_no_pushdown(urls, "own", relevant_tokens).withColumn(
        "token", explode("own")
    )
    index = rules.withColumn("token", col("tokens")[0])
    is_match = forall("tokens", lambda token: array_contains("own", token))
    return join_lookup(
        postings.drop("url"), index, ["token"], urls.drop("url").columns
    ).filter(is_match)


def _match_listed(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Join URLs to their matching rules as ``listed`` structs. The maximum takes precedence."""
    rules = listed_rules.select(
        "verdict", lower_ascii(col("host")).alias("domain"), "path"
    ).dropna()
    max_depth = rules.agg(F.max(F.size(split("domain", r"\.")))).first()[0] or 1

    def domain_suffixes(host: Column) -> Column:
        return array_distinct(
            array(*[substring_index(host, ".", ~n) for n in range(max_depth)])
        )

    postings = urls.withColumn(
        "domain", explode(let(extract_host(col("url")), domain_suffixes))
    )
    joined = join_lookup(postings, rules, ["domain"], urls.columns)
    name = concat("domain", "path")
    return joined.filter(extract_path(col("url")).startswith(col("path"))).select(
        "id",
        "address",
        struct(length(name), "verdict", name.alias("name")).alias("listed"),
    )


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop each rule for which a proper subset of its tokens is also a rule."""

    def select_subset(mask: Column) -> Column:
        return F.filter("tokens", lambda _, position: bit_get(mask, position) == 1)

    masks = sequence(lit(0), F.pow(lit(2), F.size("tokens")).cast("int") - 2)
    subsets = rules.select(
        "tokens", explode(transform(masks, select_subset)).alias("part")
    )
    redundant = subsets.join(rules.select(col("tokens").alias("part")), "part").select(
        "tokens"
    )
    return rules.join(redundant, "tokens", "left_anti")
