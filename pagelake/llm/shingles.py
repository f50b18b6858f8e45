"""Build sets of hashed word shingles and compute their signatures for the similarity join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pagelake.llm.count_tree import NUM_TOKEN_GROUPS, build_count_vectors
from pagelake.llm.frames import Batches, sum_over_partitions
from pagelake.llm.words import (
    mix64,
    counts_to_offsets,
    pack_segments,
    concat_ranges,
    sum_segments,
    split_words,
    iter_text_slices,
    rolling_hashes,
)

_COUNTER_BITS = 20


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets."""
    return _sort_and_deduplicate(*_hash_shingles(texts, shingle_size))


def compute_set_signatures(
    texts: DataFrame, shingle_size: int, threshold_percent: int
) -> DataFrame:
    """Return each row's set `size`, digest, count vector `point` and sorted blocking keys `blocks`."""
    frequency_levels = _estimate_frequency_levels(texts, shingle_size)

    def compute_batch_signatures(batches: Batches) -> Batches:
        for batch in iter_text_slices(batches):
            shingles, offsets = build_shingle_sets(batch["text"], shingle_size)
            set_sizes = np.diff(offsets)
            mixed_hashes = mix64(shingles)
            sort_keys = (
                frequency_levels[_get_counter_indices(shingles)].astype(np.uint64) << 56
                | mixed_hashes >> 8
            )
            ordered_keys, key_offsets = _sort_and_deduplicate(sort_keys, offsets)
            # Prefix filtering: a similar set must contain at least one shingle from this prefix.
            prefix_lengths = np.minimum(
                set_sizes * (100 - threshold_percent) // 100 + 1, np.diff(key_offsets)
            )
            blocking_keys = ordered_keys[
                concat_ranges(key_offsets[:-1], prefix_lengths)
            ].view(np.int64)
            count_vectors = build_count_vectors(shingles, set_sizes)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": set_sizes,
                    "digest_high": sum_segments(
                        shingles.view(np.int64), offsets, np.int64
                    ),
                    "digest_low": sum_segments(
                        mixed_hashes.view(np.int64), offsets, np.int64
                    ),
                    "point": pack_segments(
                        count_vectors.ravel(),
                        np.arange(len(offsets)) * NUM_TOKEN_GROUPS,
                    ),
                    "blocks": pa.ListArray.from_arrays(
                        counts_to_offsets(prefix_lengths), blocking_keys
                    ),
                }
            )

    digest_fields = "digest_high LONG, digest_low LONG"
    return texts.mapInArrow(
        compute_batch_signatures,
        f"doc_id LONG, size LONG, {digest_fields}, point BINARY, blocks ARRAY<LONG>",
    )


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes in order of occurrence, and the per-text offsets."""
    words = split_words(texts, fold_ascii=True)
    word_hashes = words.hashes()
    word_counts = words.counts()
    hashes_by_start = np.zeros(len(word_hashes), np.uint64)
    window_hashes = rolling_hashes(word_hashes, shingle_size)
    hashes_by_start[: len(window_hashes)] = window_hashes
    for text_index in np.flatnonzero((word_counts > 0) & (word_counts < shingle_size)):
        start, end = words.offsets[text_index : text_index + 2]
        hashes_by_start[start] = rolling_hashes(
            word_hashes[start:end], int(end - start)
        )[0]
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return hashes_by_start[
        concat_ranges(words.offsets[:-1], shingle_counts)
    ], counts_to_offsets(shingle_counts)


def _sort_and_deduplicate(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's sorted distinct values and their offsets. Sorts `values` in place."""
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], counts_to_offsets(
        sum_segments(is_first[:-1], offsets, np.int64)
    )


def _estimate_frequency_levels(texts: DataFrame, shingle_size: int) -> np.ndarray:
    """Count shingles in a fixed number of hash buckets and map the counts to quantile levels 0-127.

    The join is exact for any shingle order. Ordering by frequency avoids using common shingles as
    blocking keys.
    """

    def count_shingles(batches: Batches) -> np.ndarray:
        counters = np.zeros(1 << _COUNTER_BITS, np.int64)
        for batch in iter_text_slices(batches):
            np.add.at(
                counters,
                _get_counter_indices(_hash_shingles(batch["text"], shingle_size)[0]),
                1,
            )
        return counters

    counters = sum_over_partitions(
        texts.select("text"), count_shingles, (1 << _COUNTER_BITS,)
    )
    quantiles = np.quantile(counters, np.arange(1, 128) / 128)
    return np.searchsorted(quantiles, counters).astype(np.uint8)


def _get_counter_indices(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - _COUNTER_BITS)).view(np.int64)
