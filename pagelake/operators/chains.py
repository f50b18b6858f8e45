"""Traverse parent-pointer chains of arbitrary length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.session import materialize


def compute_ancestor_depths(nodes: DataFrame, heads: DataFrame) -> DataFrame:
    """Return each head and its ancestors as `node` and `depth`, with the head at depth 0.

    `nodes` has a `family`, a globally unique `node` and a `parent`; `heads` has the `head` of
    each `family`. Traversal stops at a parent that is null, outside the family or already visited.

    Uses pointer doubling: once depths below `stride` are known, jumps of `stride` steps double the
    range covered. No family is collected into one task, and each is dropped once fully traversed.
    """
    depth = F.col("depth")
    head_depths = heads.select(F.col("head").alias("node"), F.lit(0).alias("depth"))
    state = materialize(
        nodes.join(head_depths, "node", "left").withColumn("depth", depth.cast("long"))
    )
    visited, stride = state.where(depth == 0), 1
    while not (
        active_families := state.where(depth == stride - 1).select("family")
    ).isEmpty():
        active_nodes = state.join(active_families, "family", "left_semi")
        next_hops = active_nodes.select("family", "node", "parent").toDF(
            "family", "via", "beyond"
        )
        new_depths = (
            active_nodes.where(depth.isNotNull())
            .groupBy("family", F.col("parent").alias("node"))
            .agg((F.min(depth) + stride).alias("arrival"))
        )
        # Nodes without a parent join on their own id to avoid skew on the null key.
        join_key = F.coalesce("parent", "node")
        state = materialize(
            active_nodes.join(new_depths, ["family", "node"], "left")
            .withColumn("via", join_key)
            .join(next_hops, ["family", "via"], "left")
            .withColumn("parent", F.when(F.isnotnull("parent"), F.col("beyond")))
            .select(
                "node", "family", "parent", F.coalesce(depth, "arrival").alias("depth")
            )
        )
        visited = visited.unionByName(state.where(depth >= stride))
        stride *= 2
    return visited.select("node", "depth")
