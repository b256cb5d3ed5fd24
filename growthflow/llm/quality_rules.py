"""Quality rules with cutoffs calibrated to guarantee a maximum false rejection rate.

Very short or highly repetitive texts always fail. All other cutoffs are learned from labels using
the "learn then test" procedure (Angelopoulos et al., 2021):

1. The training split proposes, for each signal, the cutoff that best separates bad documents from
   good ones in a stratum (such as a language), falling back to the cutoff pooled across all strata.
   Scaling the proposals by a common slack gives a sequence of increasingly lenient rule sets.
2. The holdout split validates them. For each stratum, an exact binomial test is applied from most
   lenient to strictest, until it can no longer show that the false rejection rate is within the
   limit. Fixed-sequence testing needs no multiple-testing correction within a stratum, and a
   Bonferroni correction divides the significance level among the strata.

Only DataFrame functions are used. Sorts and windows run only on fixed-size histograms.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    create_map,
    desc,
    exp,
    explode,
    floor,
    get,
    greatest,
    inline,
    lead,
    least,
    length,
    lit,
    log,
    map_entries,
    map_from_entries,
    map_zip_with,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    transform_values,
    try_divide,
    when,
    xxhash64,
)

from growthflow.llm.text import (
    covered_length,
    one_based_range,
    let,
    extract_matches,
    text_or_empty,
)
from growthflow.operators.joins import join_lookup
from growthflow.scratch import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"

# Each signal is a ratio of two text metrics. Higher values indicate lower quality.
SIGNALS = {
    "symbols": ("n_symbols", "n_words"),
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_passages": ("n_repeat_words", "n_words"),
    "small_vocabulary": ("n_words", "n_distinct_words"),
}

# Signals and cutoffs are quantized to integer steps of 2% on a bounded logarithmic scale.
_STEP_RATIO = 1.02
_MAX_STEP = 400
# Minimum gain to propose a cutoff: bad documents rejected minus the cost of false rejections.
_MIN_GAIN = 2
# Proposals treat a good document as this many steps worse than it is, and count rejecting it as
# this many errors. A signal that barely separates the two classes then yields no cutoff.
_SAFETY_STEPS = 5
_FALSE_REJECTION_COST = 5


def compute_text_metrics(text: Column | str = "text") -> Column:
    """Return a struct of text metrics, all of which are zero for a null or empty text.

    Words are separated by ASCII whitespace. The fields are ``n_words``; ``word_chars``, the code
    points in those words; ``n_symbols``; ``n_dup_lines``, the non-blank lines that duplicate an
    earlier line; ``n_repeat_words``, the words covered by an 8-gram that occurs more than once;
    ``n_distinct_words``; and ``n_lines``, the non-blank lines.
    """

    def build_metrics(full_text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(full_text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": size(array_distinct(words)),
            "n_lines": size(lines),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    def split_and_measure(full_text: Column) -> Column:
        non_blank_lines = F.filter(
            split(full_text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
        )
        return let(
            extract_matches(full_text, _WORD_PATTERN),
            lambda words: let(
                non_blank_lines, lambda lines: build_metrics(full_text, words, lines)
            ),
        )

    return let(text_or_empty(text), split_and_measure)


@dataclass(frozen=True)
class QualityRules:
    """Calibrated cutoffs for evaluating and filtering documents.

    Each row is evaluated on its own text and stratum, regardless of its id. A signal equal to its
    cutoff passes. Null is treated as a regular stratum. If a stratum has too few labels for a
    guarantee, only the fixed rules apply.

    Attributes:
        by: The column to stratify by.
        limits: For each validated ``stratum``, the highest passing ``steps`` by signal, the number
            of good holdout documents (``held_out``) and how many of those fail (``reject``).
    """

    by: str
    limits: DataFrame

    def cutoffs(self) -> DataFrame:
        """Return the cutoffs in their signals' original units, one row per stratum and signal."""
        rows = self.limits.select("*", explode("steps").alias("signal", "step"))
        cutoff = F.pow(lit(_STEP_RATIO), "step").alias("cutoff")
        return rows.select(col("stratum.name").alias(self.by), "signal", cutoff)

    def judge(self, docs: DataFrame) -> DataFrame:
        """Evaluate the rules on every row.

        Returns:
            ``doc_id``, the fields of :func:`compute_text_metrics`, ``base_failed``, ``kept`` and
            ``exceeded``.
        """
        rows = self._with_steps(docs, col("doc_id"))
        return rows.select("doc_id", inline(array(_quality_verdict())))

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass all rules."""
        rows = self._with_steps(docs, struct("*").alias("row"))
        return rows.filter(_quality_verdict()["kept"]).select("row.*")

    def _with_steps(self, docs: DataFrame, passthrough_col: Column) -> DataFrame:
        rows = docs.select(passthrough_col, "text", _stratum_key(self.by))
        steps = self.limits.select("stratum", "steps")
        return join_lookup(rows, steps, ["stratum"], ["text"], keep_unmatched=True)


def calibrate(
    docs: DataFrame,
    labels: DataFrame,
    by: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    holdout_share: float = 0.7,
) -> QualityRules:
    """Learn cutoffs from all the labelled documents.

    With probability ``confidence``, jointly across all strata, the learned cutoffs reject at most
    ``max_false_rejection`` of the distinct good texts that pass the fixed rules.

    Args:
        docs: Input documents. Duplicate texts count once and fall in the same split.
        labels: ``doc_id`` and ``label``, 1 for good and 0 for bad. Other rows are ignored. A text
            with both labels counts once under each.
        by: The column of ``docs`` to stratify by.
        max_false_rejection: Maximum false rejection rate per stratum, for all signals combined.
        confidence: Confidence level of the guarantee.
        holdout_share: Fraction of the labelled texts held out to validate the cutoffs.
    """
    valid_labels = (
        labels.filter(col("label").isin(0, 1)).select("doc_id", "label").distinct()
    )
    labelled = join_lookup(
        docs.select("doc_id", "text", _stratum_key(by)),
        valid_labels,
        ["doc_id"],
        ["text"],
    )
    with_metrics = labelled.select(
        "stratum",
        "label",
        xxhash64("text").alias("hash"),
        explode(array(compute_text_metrics())),
    )
    eligible = with_metrics.filter(~_fails_fixed_rules(col("col")))
    steps = map_entries(
        _build_signal_map(lambda name: _quantize_signal(col("col"), name))
    )
    examples = materialize(
        eligible.select("stratum", "label", "hash", steps.alias("own")).distinct()
    )

    is_holdout = pmod("hash", lit(1000)) < 1000 * holdout_share
    positives = examples.filter(is_holdout & (col("label") == 1))
    proposals = materialize(
        _propose_cutoffs(
            examples.filter(~is_holdout), positives.select("stratum").distinct()
        )
    )
    return QualityRules(
        by,
        materialize(
            _validate_cutoffs(positives, proposals, max_false_rejection, confidence)
        ),
    )


def allowed_failures(trials: Column, rate: float, significance: float) -> Column:
    """Return the maximum failure count that still shows the true rate is below ``rate``.

    This is the largest k with P(Binomial(trials, rate) <= k) <= significance, or -1 if there is
    none. ``significance`` must be at most 0.5. Terms are computed in log space to avoid underflow
    with many trials.
    """

    def accumulate_cdf(acc: Column, k: Column) -> Column:
        cdf = acc["mass"] + exp(acc["log_term"])
        return struct(
            (acc["log_term"] + log((trials - k) / (k + 1) * odds)).alias("log_term"),
            cdf.alias("mass"),
            when(cdf <= significance, k).otherwise(acc["allowed"]).alias("allowed"),
        )

    odds = rate / (1 - rate)
    initial = struct(
        (trials * math.log1p(-rate)).alias("log_term"),
        lit(0.0).alias("mass"),
        lit(-1).cast("long").alias("allowed"),
    )
    return aggregate(sequence(lit(0), floor(trials * rate)), initial, accumulate_cdf)[
        "allowed"
    ]


def _propose_cutoffs(examples: DataFrame, strata: DataFrame) -> DataFrame:
    """Return a ``proposal`` per ``stratum`` that maps the informative signals to their cutoffs."""
    per_stratum = strata.join(
        _find_best_cutoffs(examples, "stratum"), "stratum", "left"
    )
    with_pooled = per_stratum.withColumn(
        "pooled", _find_best_cutoffs(examples).scalar()
    )
    steps = coalesce("steps", "pooled")
    merged = map_zip_with(
        steps, "pooled", lambda _, step, pooled: coalesce(step, pooled)
    )
    return with_pooled.select("stratum", merged.alias("proposal"))


def _find_best_cutoffs(examples: DataFrame, *by: str) -> DataFrame:
    """Return each group's lowest-cost cutoffs as ``steps``, midway between observed values."""
    signals = examples.select(*by, "label", inline("own").alias("signal", "step"))
    step = (col("step") + _SAFETY_STEPS * col("label")).alias("step")
    gain = F.sum(when(col("label") == 1, -_FALSE_REJECTION_COST).otherwise(1)).alias(
        "gain"
    )
    desc_window = Window.partitionBy(*by, "signal").orderBy(desc("step"))
    candidates = (
        signals.groupBy(*by, "signal", step)
        .agg(gain)
        .withColumn("gain", F.sum("gain").over(desc_window))
        .withColumn("cutoff", floor((col("step") + lead("step").over(desc_window)) / 2))
        .filter((col("gain") >= _MIN_GAIN) & col("cutoff").isNotNull())
    )
    best = candidates.groupBy(*by, "signal").agg(
        F.max(struct("gain", "cutoff")).alias("best")
    )
    steps = map_from_entries(collect_list(struct("signal", "best.cutoff")))
    return best.groupBy(*by).agg(steps.alias("steps"))


def _validate_cutoffs(
    positives: DataFrame, proposals: DataFrame, rate: float, confidence: float
) -> DataFrame:
    """Relax each stratum's proposal by the minimum slack that passes the binomial test."""
    excess = transform("own", lambda s: s["value"] - col("proposal")[s["key"]])
    required_slack = greatest(array_max(excess), lit(0)).alias("slack")
    with_proposals = join_lookup(positives, proposals, ["stratum"], ["hash"])
    histogram = with_proposals.groupBy("stratum", required_slack).count()
    strata = histogram.groupBy("stratum").agg(
        F.sum("count").alias("held_out"),
        collect_list(struct("slack", "count")).alias("needs"),
    )

    def count_rejected(slack: Column) -> Column:
        rejected_bins = F.filter("needs", lambda entry: entry["slack"] > slack)
        return aggregate(
            rejected_bins["count"], lit(0).cast("long"), lambda acc, n: acc + n
        )

    significance = (1 - confidence) / max(proposals.count(), 1)
    candidates = strata.join(proposals, "stratum")
    slacks = array_append(col("needs")["slack"], lit(0).cast("long"))
    min_slack = let(
        allowed_failures(col("held_out"), rate, significance),
        lambda allowed: array_min(
            F.filter(slacks, lambda slack: count_rejected(slack) <= allowed)
        ),
    )
    validated = candidates.withColumn("slack", explode(array_compact(array(min_slack))))
    return validated.select(
        "stratum",
        transform_values("proposal", lambda _, step: step + col("slack")).alias(
            "steps"
        ),
        "held_out",
        count_rejected(col("slack")).alias("reject"),
    )


def _quality_verdict() -> Column:
    """Evaluate the ``text`` column against the fixed rules and the cutoffs in ``steps``."""

    def evaluate(metrics: Column) -> Column:
        flags = [
            when(_quantize_signal(metrics, s) > col("steps")[s], lit(s))
            for s in SIGNALS
        ]
        exceeded = array_compact(array(*flags))
        base_failed = _fails_fixed_rules(metrics)
        leading_fields = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        return struct(
            *[metrics[name].alias(name) for name in leading_fields],
            base_failed.alias("base_failed"),
            (~base_failed & (size(exceeded) == 0)).alias("kept"),
            array_join(exceeded, ",").alias("exceeded"),
            *[metrics[name].alias(name) for name in ("n_distinct_words", "n_lines")],
        )

    return let(compute_text_metrics(), evaluate)


def _fails_fixed_rules(metrics: Column) -> Column:
    n_words = metrics["n_words"]
    n_repeated = metrics["n_repeat_words"]
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)


def _quantize_signal(metrics: Column, signal: str) -> Column:
    ratio = try_divide(*[metrics[name] for name in SIGNALS[signal]])
    step = greatest(ceil(log(ratio) / math.log(_STEP_RATIO)), lit(-_MAX_STEP))
    return least(step, lit(_MAX_STEP))


def _build_signal_map(value_fn: Callable[[str], Column]) -> Column:
    return create_map(
        *[part for name in SIGNALS for part in (lit(name), value_fn(name))]
    )


def _stratum_key(by: str) -> Column:
    """Wrap the stratum in a struct to make it a null-safe join key."""
    return struct(col(by).cast("string").alias("name")).alias("stratum")


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, sorting by 64-bit hash so that duplicates are adjacent."""

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            before = get(sorted_ngrams, index - 1)
            after = get(sorted_ngrams, index + 1)
            return (ngram["hash"] == before["hash"]) | (ngram["hash"] == after["hash"])

        return covered_length(F.filter(sorted_ngrams, is_duplicate)["span"])

    def with_span(ngram_hash: Column, start: Column) -> Column:
        span = struct(start.alias("start"), (start + REPEAT_WINDOW).alias("stop"))
        return struct(ngram_hash.alias("hash"), span.alias("span"))

    def count_from_hashes(hashes: Column) -> Column:
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        sorted_ngrams = sort_array(transform(hashes, with_span))
        return when(has_duplicates, let(sorted_ngrams, count_covered_words)).otherwise(
            0
        )

    starts = one_based_range(size(words) - REPEAT_WINDOW + 1)
    return let(
        transform(starts, lambda i: xxhash64(F.slice(words, i, REPEAT_WINDOW))),
        count_from_hashes,
    )
