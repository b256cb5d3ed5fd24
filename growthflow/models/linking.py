"""Entity resolution for users who changed their login.

A login change appears as one login going permanently inactive and another starting soon after. Two
logins are compared if they follow that pattern and share a blocking key (``trait``): a repository
or their normalized login. For popular repositories, logins are joined on time buckets and pruned
by an upper bound on their score, so no link is lost. Each candidate pair is scored on the full
activity of both logins.

A pair is linked on either of two kinds of evidence:

``spelling``  The logins differ only in case, padding or Unicode form, and share a repository.
``habits``    Their score meets the threshold. It combines the fraction of their events in shared
              repositories, the rarity of those repositories, their typical hours and the gap
              between them. It does not depend on the total number of accounts in the table.
"""

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    ceil,
    coalesce,
    col,
    cos,
    count,
    count_if,
    desc,
    exp,
    explode,
    floor,
    least,
    lit,
    log,
    log1p,
    pandas_udf,
    sequence,
    sin,
    struct,
    unix_seconds,
    when,
)

from growthflow.functions.events import is_bot, is_placeholder
from growthflow.functions.times import (
    DAY_SECONDS,
    add_seconds,
    hour_to_angle,
    to_timestamp_ltz,
)
from growthflow.operators.growth import aggregate_activity, summarize_growth
from growthflow.operators.joins import join_lookup
from growthflow.operators.keys import first_per_key
from growthflow.operators.renames import resolve_rename_chains
from growthflow.scratch import materialize

_PAIR_KEY = ("old_login", "new_login")
_SILENCE_WEIGHT, _HOUR = 0.85, 1 / 24
# Number of time buckets that the maximum gap is split into.
_NUM_BANDS = 30
# Prevents rounding error from pushing an upper bound below the true value.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LinkRule:
    """Thresholds for detecting a login change. The defaults favour precision over recall.

    Attributes:
        max_silence_days: Maximum gap between the old login's last event and the new login's first.
        max_sharing: Maximum logins per repository for a direct self-join, without time bucketing
            or pruning. Affects performance only.
        min_overlap: Minimum fraction of both logins' events in shared repositories for a
            ``habits`` link.
        min_score: Minimum log odds for a ``habits`` link.
    """

    max_silence_days: int = 90
    max_sharing: int = 500
    min_overlap: float = 0.65
    min_score: float = 1.0


DEFAULT_LINK_RULE = LinkRule()


def link_logins(events_df: DataFrame, rule: LinkRule = DEFAULT_LINK_RULE) -> DataFrame:
    """Return one row per login change, with its ``evidence`` and the user's ``current_login``.

    Each login has at most one predecessor and one successor. Conflicts are resolved by preferring
    ``spelling`` over ``habits``, then the higher ``score``.
    """
    repo_activity_df = materialize(_login_repo_activity(events_df))
    accounts_df = materialize(_account_profiles(repo_activity_df))
    pairs_df = _compare_candidate_pairs(
        materialize(_repo_traits(repo_activity_df, accounts_df)), accounts_df, rule
    )
    for side in ("old", "new"):
        pairs_df = pairs_df.join(
            accounts_df.toDF(f"{side}_login", side), f"{side}_login"
        )

    overlap = col("repo_overlap")
    score = _score(col("old"), col("new"), overlap, col("rarity"))
    is_spelling_match = col("same_spelling") & (overlap > 0)
    is_behaviour_match = (overlap >= rule.min_overlap) & (score >= rule.min_score)
    links_df = pairs_df.where(is_spelling_match | is_behaviour_match).select(
        *_PAIR_KEY,
        col("old.last_seen").alias("last_seen_at"),
        col("new.first_seen").alias("first_seen_at"),
        when(is_spelling_match, "spelling").otherwise("habits").alias("evidence"),
        overlap,
        score.alias("score"),
    )
    sort_key = struct(col("evidence") != "spelling", -col("score"), *_PAIR_KEY)
    for side in reversed(_PAIR_KEY):
        links_df = first_per_key(links_df, [side], sort_key)
    return _with_current_login(materialize(links_df))


def growth_with_linked_logins(events_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """The monthly growth summary with all linked logins of a person counted as one user."""
    login_mapping_df = links_df.select(
        col("old_login").alias("user_id"), "current_login"
    )
    activity_df = aggregate_activity(events_df).join(
        login_mapping_df, "user_id", "left"
    )
    canonical_id = coalesce("current_login", "user_id").alias("user_id")
    return summarize_growth(activity_df.select(canonical_id, "period").distinct())


def _login_repo_activity(events_df: DataFrame) -> DataFrame:
    """Aggregate activity per non-bot login and repository.

    First and last seen times cover all events; counts and hour-of-day sums exclude placeholders.
    """
    event_time = col("event_created_at")
    is_live = ~is_placeholder()
    hour_angle = when(is_live, hour_to_angle(event_time))
    return (
        events_df.where(~is_bot())
        .groupBy(col("actor_login").alias("login"), "repo_name")
        .agg(
            F.min(event_time).alias("first_seen"),
            F.max(event_time).alias("last_seen"),
            count_if(is_live).alias("events"),
            F.sum(sin(hour_angle)).alias("sin"),
            F.sum(cos(hour_angle)).alias("cos"),
        )
    )


def _account_profiles(repo_activity_df: DataFrame) -> DataFrame:
    """Build an ``account`` struct per login: first and last seen, live event count, mean hour angle."""
    account = struct(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("events").alias("events"),
        atan2(F.sum("sin"), F.sum("cos")).alias("usual_angle"),
    )
    return repo_activity_df.groupBy("login").agg(account.alias("account"))


def _repo_traits(repo_activity_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Return each login's shared repositories as ``trait`` rows, with their ``share`` of its events."""
    live_df = repo_activity_df.where(col("events") > 0).withColumnRenamed(
        "repo_name", "trait"
    )
    repo_traits_df = join_lookup(
        _with_sharing_count(live_df), accounts_df, ["login"], spread_by=["trait"]
    )
    share = (col("events") / col("account.events")).alias("share")
    return repo_traits_df.select("login", "account", "trait", "sharing", share)


def _with_sharing_count(traits_df: DataFrame) -> DataFrame:
    login_counts_df = traits_df.groupBy("trait").agg(count("*").alias("sharing"))
    return join_lookup(
        traits_df,
        login_counts_df.where(col("sharing") > 1),
        ["trait"],
        spread_by=["login"],
    )


def _compare_candidate_pairs(
    repo_traits_df: DataFrame, accounts_df: DataFrame, rule: LinkRule
) -> DataFrame:
    """Return candidate pairs with ``repo_overlap`` and ``rarity`` summed over all shared repositories."""

    @pandas_udf("string")
    def normalize_login(logins: pd.Series) -> pd.Series:
        return logins.str.normalize("NFKC").str.strip().str.casefold()

    def union_and_aggregate(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("repo_overlap", "rarity")]
        combined_df = left_df.union(right_df).toDF(
            *_PAIR_KEY, "repo_overlap", "rarity", "same_spelling"
        )
        return combined_df.groupBy(*_PAIR_KEY).agg(
            *sums, F.max("same_spelling").alias("same_spelling")
        )

    overlap = (col("old_share") + col("new_share")) / 2
    shared_repo_cols = overlap, _rarity(), lit(False)
    is_popular = col("sharing") > rule.max_sharing
    old_df, new_df = _self_join_sides(repo_traits_df.where(~is_popular))
    rare_pairs_df = (
        old_df.join(new_df, ["trait", "sharing"])
        .where(_follows_within_max_gap(rule))
        .select(*_PAIR_KEY, *shared_repo_cols)
    )

    normalized_df = _with_sharing_count(
        materialize(accounts_df.withColumn("trait", normalize_login("login")))
    )
    spelling_pairs_df = _find_successor_pairs(
        normalized_df.withColumn("reach", lit(rule.max_silence_days)), rule
    )
    popular_pairs_df = _find_candidate_pairs(repo_traits_df.where(is_popular), rule)
    unscored_cols = *_PAIR_KEY, lit(0.0), lit(0.0)
    unscored_pairs_df = spelling_pairs_df.select(*unscored_cols, lit(True))
    unscored_pairs_df = unscored_pairs_df.union(
        popular_pairs_df.select(*unscored_cols, lit(False))
    )
    candidates_df = materialize(union_and_aggregate(rare_pairs_df, unscored_pairs_df))

    old_df, new_df = _self_join_sides(repo_traits_df.where(is_popular))
    popular_overlap_df = candidates_df.join(old_df, "old_login").join(
        new_df, ["new_login", "trait", "sharing"]
    )
    return union_and_aggregate(
        candidates_df, popular_overlap_df.select(*_PAIR_KEY, *shared_repo_cols)
    )


def _find_candidate_pairs(repo_traits_df: DataFrame, rule: LinkRule) -> DataFrame:
    """Find all pairs that could qualify for a ``habits`` link on these repositories alone.

    Uses prefix filtering: a pair is found through its least popular shared repository. Its overlap
    is limited by each login's activity in that repository and its more popular ones, which bounds
    the score and therefore the allowed gap. That gap shrinks as repository popularity grows, until
    no pairs remain.
    """
    cumulative_window = Window.partitionBy("login").orderBy(desc("sharing"), "trait")
    bounds = {"share": F.sum("share"), "rarity": F.sum(_rarity())}
    bounded_df = repo_traits_df.withColumns(
        {
            name: bound.over(cumulative_window) + _TOLERANCE
            for name, bound in bounds.items()
        }
    )
    max_overlap = (col("share") + 1) / 2
    max_similarity = _likeness(
        col("account.events"), max_overlap, lit(1.0), col("rarity")
    )
    max_gap_days = least(
        _gap_days_for_penalty(max_similarity - rule.min_score),
        lit(rule.max_silence_days),
    )
    eligible_df = bounded_df.withColumn("reach", max_gap_days).where(
        max_overlap >= rule.min_overlap
    )
    pairs_df = _find_successor_pairs(
        materialize(eligible_df.where(col("reach") >= 0)), rule
    )

    overlap = (col("old_share") + col("new_share")) / 2
    rarity = least("old_rarity", "new_rarity")
    score = _score(col("old_account"), col("new_account"), overlap, rarity)
    return pairs_df.where((overlap >= rule.min_overlap) & (score >= rule.min_score))


def _find_successor_pairs(traits_df: DataFrame, rule: LinkRule) -> DataFrame:
    """Pair logins that share a trait and follow within ``reach`` days, using a bucketed range join."""
    bucket_seconds = max(rule.max_silence_days * DAY_SECONDS / _NUM_BANDS, 1)
    old_last_seen = _epoch_seconds(col("old_account.last_seen"))
    new_first_seen = _epoch_seconds(col("new_account.first_seen"))
    range_end = old_last_seen + ceil(col("old_reach").cast("double") * DAY_SECONDS)
    buckets = sequence(
        floor(old_last_seen / bucket_seconds), floor(range_end / bucket_seconds)
    )
    old_df, new_df = _self_join_sides(traits_df)
    old_df = old_df.withColumn("band", explode(buckets))
    new_df = new_df.withColumn("band", floor(new_first_seen / bucket_seconds))
    pairs_df = join_lookup(
        old_df, new_df, ["trait", "sharing", "band"], spread_by=["old_login"]
    )
    return pairs_df.where(_follows_within_max_gap(rule))


def _self_join_sides(traits_df: DataFrame) -> list[DataFrame]:
    non_key_cols = [
        name for name in traits_df.columns if name not in ("trait", "sharing")
    ]
    return [
        traits_df.withColumnsRenamed({c: f"{side}_{c}" for c in non_key_cols})
        for side in ("old", "new")
    ]


def _follows_within_max_gap(rule: LinkRule) -> Column:
    old_last_seen = col("old_account.last_seen")
    new_first_seen = col("new_account.first_seen")
    return (old_last_seen < new_first_seen) & (
        new_first_seen
        <= add_seconds(old_last_seen, rule.max_silence_days * DAY_SECONDS)
    )


def _epoch_seconds(timestamp: Column) -> Column:
    return unix_seconds(to_timestamp_ltz(timestamp))


def _rarity() -> Column:
    return log1p(1000 / col("sharing"))


def _score(
    old_account: Column, new_account: Column, overlap: Column, rarity: Column
) -> Column:
    """Return the log odds of a login change.

    The weights were fitted on highly active logins whose histories were split in two.
    """
    event_count = least(old_account["events"], new_account["events"])
    hour_similarity = cos(old_account["usual_angle"] - new_account["usual_angle"])
    gap_days = (
        _epoch_seconds(new_account["first_seen"])
        - _epoch_seconds(old_account["last_seen"])
    ) / DAY_SECONDS
    return _likeness(
        event_count, overlap, hour_similarity, rarity
    ) - _SILENCE_WEIGHT * log(gap_days + _HOUR)


def _likeness(
    event_count: Column, overlap: Column, hour_similarity: Column, rarity: Column
) -> Column:
    """Return the similarity score before the gap penalty."""
    # Down-weight logins with few events, since their behaviour is weak evidence.
    confidence = event_count / (event_count + 5)
    return (
        12 * confidence * overlap
        + 3.9 * confidence * hour_similarity
        + 2.9 * log(rarity)
        - 13
    )


def _gap_days_for_penalty(penalty: Column) -> Column:
    """Return the gap in days that lowers a score by ``penalty``."""
    return exp(penalty / _SILENCE_WEIGHT) - _HOUR


def _with_current_login(links_df: DataFrame) -> DataFrame:
    renames_df = links_df.select("old_login", "new_login", "first_seen_at")
    chains_df = resolve_rename_chains(
        renames_df.toDF("old_name", "new_name", "renamed_at")
    )
    current_logins_df = chains_df.select("old_name", "current_name").toDF(
        "old_login", "current_login"
    )
    return links_df.join(current_logins_df, "old_login")
