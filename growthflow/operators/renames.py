"""Resolve current repository names from a rename log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from growthflow.functions.times import to_timestamp_ltz
from growthflow.operators.growth import growth_summary
from growthflow.operators.joins import join_lookup, estimate_size_bytes
from growthflow.operators.keys import first_per_key
from growthflow.scratch import materialize_with_metrics


def resolve_current_names(renames: DataFrame) -> DataFrame:
    """Map every name in the rename log to its current name and the number of hops to reach it."""
    repo_name = col("repo_name")
    all_names = _valid_renames(renames).select(
        explode(array("old_name", "new_name")).alias("repo_name")
    )
    return (
        all_names.distinct()
        .join(resolve_rename_chains(renames), repo_name == col("old_name"), "left")
        .select(
            repo_name,
            coalesce("current_name", repo_name).alias("current_name"),
            zeroifnull("hops").alias("hops"),
            "last_renamed_at",
        )
    )


def with_current_repo_names(events: DataFrame, renames: DataFrame) -> DataFrame:
    """Replace each event's ``repo_name`` with the repository's current name."""
    name_lookup = resolve_rename_chains(renames).select(
        col("old_name").alias("repo_name"), "current_name"
    )
    salt_cols = ["actor_login", "event_created_at"]
    joined = join_lookup(
        events, name_lookup, ["repo_name"], salt_cols, keep_unmatched=True
    )
    resolved = joined.withColumn("repo_name", coalesce("current_name", "repo_name"))
    return resolved.select(*events.columns)


def growth_across_renames(events: DataFrame, renames: DataFrame) -> DataFrame:
    """The monthly growth summary per repository, with all its names counted as the current one."""
    summary = growth_summary(with_current_repo_names(events, renames), by=["repo_name"])
    return summary.withColumnRenamed("repo_name", "current_name")


def resolve_rename_chains(renames: DataFrame) -> DataFrame:
    """Follow the latest renames from each ``old_name`` while their timestamps strictly increase.

    Uses pointer jumping: each iteration joins every unfinished chain to the chain that starts at
    its current name, doubling its length, so n renames take about log2(n) iterations. Strictly
    increasing timestamps rule out cycles.
    """
    newest_first = struct(-unix_micros(to_timestamp_ltz(col("renamed_at"))), "new_name")
    chains = first_per_key(_valid_renames(renames), ["old_name"], newest_first).select(
        "old_name",
        col("renamed_at").alias("first_renamed_at"),
        col("new_name").alias("current_name"),
        col("renamed_at").alias("last_renamed_at"),
        lit(1).alias("hops"),
        lit(False).alias("finished"),
    )
    metric_exprs = {
        "unfinished": count_if(~col("finished")),
        "size": estimate_size_bytes(chains.columns),
    }
    while True:
        chains, metrics = materialize_with_metrics(chains, **metric_exprs)
        if not metrics["unfinished"]:
            return chains
        chains = chains.filter("finished").unionByName(
            _pointer_jump(chains, metrics["size"])
        )


def _valid_renames(renames: DataFrame) -> DataFrame:
    return renames.dropna().filter(col("old_name") != col("new_name"))


def _pointer_jump(chains: DataFrame, size_bytes: int) -> DataFrame:
    """Extend each unfinished chain with the chain from its current name, if that starts later."""
    joined = join_lookup(
        chains.filter(~col("finished")),
        chains.select(
            col("old_name").alias("current_name"), struct("*").alias("onward")
        ),
        key=["current_name"],
        spread_by=["old_name"],
        keep_unmatched=True,
        size_bytes=size_bytes,
    )
    next_chain = when(
        col("onward.first_renamed_at") > col("last_renamed_at"), col("onward")
    )
    return joined.select(
        "old_name",
        "first_renamed_at",
        coalesce(next_chain["current_name"], "current_name").alias("current_name"),
        coalesce(next_chain["last_renamed_at"], "last_renamed_at").alias(
            "last_renamed_at"
        ),
        (col("hops") + zeroifnull(next_chain["hops"])).alias("hops"),
        coalesce(next_chain["finished"], lit(True)).alias("finished"),
    )
