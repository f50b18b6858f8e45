"""R-trees over count vectors, for set similarity search without an all-pairs comparison.

A set's tokens are hashed into groups, and the token counts per group form a vector. The overlap of
two sets is at most the sum of their vectors' element-wise minima. The same sum against the upper
corner of a node's bounding box bounds the overlap with every set in that subtree (Zhang, Wu,
Wang and Xing, "A transformation-based framework for KNN set similarity search", TKDE 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from pagelake.llm.words import counts_to_offsets, counts_to_segment_ids, concat_ranges

NUM_TOKEN_GROUPS = 256

_FANOUT = 8
_PAIRS_PER_BATCH = 1 << 15


class BoundingBoxes(NamedTuple):
    """The bounding boxes of one tree level; a single set is also represented as a box.

    Each box stores the upper `corner` of its count vectors, the minimum set size (`least_size`),
    the maximum possible overlap of any of its sets (`reach`), and the range of their labels. Two
    sets that match on any label need not be compared.
    """

    corner: np.ndarray
    least_size: np.ndarray
    reach: np.ndarray
    least_labels: np.ndarray
    greatest_labels: np.ndarray

    def take(self, indices: np.ndarray) -> BoundingBoxes:
        """Return the boxes at `indices`."""
        return BoundingBoxes(*[column[indices] for column in self])

    def merged(self, starts: np.ndarray) -> BoundingBoxes:
        """Merge consecutive boxes into one bounding box per segment, split at `starts`."""
        reducers = np.maximum, np.minimum, np.maximum, np.minimum, np.maximum
        return BoundingBoxes(
            *[ufunc.reduceat(column, starts) for ufunc, column in zip(reducers, self)]
        )


def build_count_vectors(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one count vector per set from concatenated token hashes. Counts are capped at 255."""
    flat_indices = counts_to_segment_ids(sizes) * NUM_TOKEN_GROUPS + (
        tokens % NUM_TOKEN_GROUPS
    ).view(np.int64)
    counts = np.bincount(flat_indices, minlength=len(sizes) * NUM_TOKEN_GROUPS)
    return np.minimum(counts, 255).astype(np.uint8).reshape(-1, NUM_TOKEN_GROUPS)


def meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return whether the overlap gives a Jaccard similarity of at least `threshold_pct` percent."""
    return 100 * overlap >= threshold_pct * (size_sum - overlap)


def find_candidate_pairs(
    leaves: BoundingBoxes,
    tree_sizes: np.ndarray,
    queries: BoundingBoxes,
    query_trees: np.ndarray,
    threshold_pct: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query, leaf) indices whose similarity upper bound meets the threshold.

    `leaves` concatenates the sets of several trees, each bulk-loaded in the order given. Each query
    searches only its own tree, and queries descend together, one level at a time.
    """
    levels = [leaves]
    child_ranges = []
    node_counts = tree_sizes
    while node_counts.max() > 1:
        parent_counts = -(-node_counts // _FANOUT)
        local_offsets = _FANOUT * concat_ranges(
            np.zeros_like(parent_counts), parent_counts
        )
        starts = (
            np.repeat(counts_to_offsets(node_counts)[:-1], parent_counts)
            + local_offsets
        )
        child_ranges.append((starts, np.diff(starts, append=node_counts.sum())))
        levels.append(levels[-1].merged(starts))
        node_counts = parent_counts

    overflow_counts = queries.least_size - queries.corner.sum(axis=1, dtype=np.int64)

    def prune(
        query_idx: np.ndarray, node_idx: np.ndarray, level: BoundingBoxes
    ) -> tuple[np.ndarray, np.ndarray]:
        query_boxes = queries.take(query_idx)
        node_boxes = level.take(node_idx)
        minima_sum = np.minimum(query_boxes.corner, node_boxes.corner).sum(
            axis=1, dtype=np.int32
        )
        max_overlap = np.minimum(
            minima_sum + overflow_counts[query_idx],
            np.minimum(query_boxes.reach, node_boxes.reach),
        )
        labels = query_boxes.least_labels
        same_label = (node_boxes.least_labels == labels) & (
            node_boxes.greatest_labels == labels
        )
        is_candidate = meets_jaccard_threshold(
            max_overlap, query_boxes.least_size + node_boxes.least_size, threshold_pct
        )
        is_candidate &= ~same_label.any(axis=1)
        return query_idx[is_candidate], node_idx[is_candidate]

    batch_ids = np.cumsum(tree_sizes[query_trees]) // _PAIRS_PER_BATCH
    for query_idx in np.split(
        np.arange(len(query_trees)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        query_idx, node_idx = prune(query_idx, query_trees[query_idx], levels[-1])
        for level, (starts, counts) in zip(levels[-2::-1], child_ranges[::-1]):
            child_idx = concat_ranges(starts[node_idx], counts[node_idx])
            query_idx, node_idx = prune(
                np.repeat(query_idx, counts[node_idx]), child_idx, level
            )
        yield query_idx, node_idx
