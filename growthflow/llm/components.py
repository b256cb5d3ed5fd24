"""Distributed connected components for graphs that do not fit on one machine."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from growthflow.operators.joins import join_lookup, estimate_size_bytes
from growthflow.scratch import materialize_with_metrics

_EDGES_PER_TASK = 2_000_000


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest reachable node.

    The smallest node of each component is omitted from the result. ``raw_edges`` has two node
    columns. Edge direction, duplicate edges, self-loops and edges with a null endpoint are ignored.

    In each iteration, every node takes its smallest neighbour as its parent. The edge to the parent
    is redirected to the grandparent, and every other edge to the parents of its endpoints (based on
    Liu and Tarjan, 2019). Path lengths halve, the edge count never grows, and at convergence every
    component is a star. Neighbours are aggregated rather than collected into lists, and each
    iteration is materialized to shared storage.
    """
    src, dst = (col(name) for name in raw_edges.columns)
    edges, metrics = materialize_with_metrics(
        _orient_edges(raw_edges, src, dst), edges=count("*")
    )
    while True:
        num_partitions = max(1, math.ceil(metrics["edges"] / _EDGES_PER_TASK))
        min_neighbours = (
            edges.groupBy("node")
            .agg(F.min("other").alias("parent"))
            .coalesce(num_partitions)
        )
        parents, parent_metrics = materialize_with_metrics(
            min_neighbours, size=estimate_size_bytes(min_neighbours.columns)
        )
        size_bytes = parent_metrics["size"]
        with_parent = join_lookup(
            edges, parents, ["node"], ["other"], size_bytes=size_bytes
        )
        other_parents = parents.toDF("other", "above_other")
        joined = join_lookup(
            with_parent,
            other_parents,
            ["other"],
            ["node"],
            keep_unmatched=True,
            size_bytes=size_bytes,
        )

        is_parent_edge = col("other") == col("parent")
        redirected = _orient_edges(
            joined,
            when(is_parent_edge, col("node")).otherwise(col("parent")),
            coalesce("above_other", "other"),
            (~is_parent_edge | col("above_other").isNotNull()).alias("moved"),
        )
        deduplicated = (
            redirected.groupBy("node", "other")
            .agg(F.max("moved").alias("moved"))
            .coalesce(num_partitions)
        )
        edges, metrics = materialize_with_metrics(
            deduplicated, edges=count("*"), moved=count_if("moved")
        )
        if not metrics["moved"]:
            return parents.toDF("node", "component")


def _orient_edges(
    df: DataFrame, src: Column, dst: Column, *extra_cols: Column
) -> DataFrame:
    """Direct edges from the larger ``node`` to the smaller ``other``; drop self-loops and nulls."""
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("other")
    return df.filter(src != dst).select(*endpoints, *extra_cols)
