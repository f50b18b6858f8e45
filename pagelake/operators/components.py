"""Connected components by randomised contraction.

Each iteration assigns the nodes new pseudo-random ranks and merges every node into the
lowest-ranked node known to be connected to it. This removes a constant fraction of the nodes for
any topology, so long chains take a logarithmic number of iterations (Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020). Each task also contracts its own edges
locally, which collapses the final, small iterations into one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake.operators.skew import join_summary
from pagelake.schemas import columns
from pagelake.session import materialize

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with its `component` (minimum node) and its `size`.

    Pass isolated nodes as self-loops. Each task holds at most about
    `edges_per_chunk` edges in memory at a time.
    """
    levels = []
    remaining = materialize(_to_undirected_edges(edges))
    while (num_edges := remaining.count()) or not levels:
        # Larger partitions let each task contract more of the graph locally.
        chunks = remaining.coalesce(num_edges // edges_per_chunk + 1)
        representatives = materialize(
            _choose_representatives(chunks, len(levels), edges_per_chunk)
        )
        levels.append(representatives)
        contracted = _relabel_nodes(
            _relabel_nodes(remaining, "a", representatives), "b", representatives
        )
        remaining = materialize(
            _to_undirected_edges(contracted.where(F.col("a") != F.col("b")))
        )

    # Resolve labels from the last iteration backwards so that each level is joined only once.
    nodes = reduce(
        lambda acc, level: _relabel_nodes(level, "leader", acc), reversed(levels)
    )
    components = nodes.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_summary(nodes, components, ["leader"]).drop("leader")


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in `column` with its representative, if it has one."""
    joined = df.join(representatives.toDF(column, "_next"), column, "left")
    return joined.withColumn(column, F.coalesce("_next", column)).select(*df.columns)


def _choose_representatives(
    edges: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    """Map each `node` to its `leader`: the lowest-ranked node connected to it in any one chunk."""

    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, rank_a, rank_b = pa.Table.from_batches(chunk).columns
        # Index the chunk's nodes from 0 in rank order.
        endpoints = pa.concat_arrays(a.chunks + b.chunks).dictionary_encode()
        ids = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[ids] = np.concatenate([rank_a, rank_b])
        rank_order = np.argsort(ranks)
        local_edges = np.argsort(rank_order)[ids].reshape(2, -1)
        # Union-find: link each edge's higher root to its lower root, then compress paths.
        parent = np.arange(len(rank_order))
        while ((roots := parent[local_edges])[0] != roots[1]).any():
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
        nodes = endpoints.dictionary.take(rank_order)
        return pa.record_batch({"node": nodes, "leader": nodes.take(parent)})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_buffered = [], 0
        for batch in batches:
            chunk.append(batch)
            num_buffered += batch.num_rows
            if num_buffered >= edges_per_chunk:
                yield contract_chunk(chunk)
                chunk, num_buffered = [], 0
        if num_buffered:
            yield contract_chunk(chunk)

    def hash_rank(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    node_type = edges.schema["a"].dataType
    return (
        edges.select(
            "a", "b", hash_rank("a").alias("rank_a"), hash_rank("b").alias("rank_b")
        )
        .mapInArrow(contract_partition, columns(node=node_type, leader=node_type))
        .groupBy("node")
        .agg(F.min(F.struct(hash_rank("leader"), "leader"))["leader"].alias("leader"))
    )
