"""Latent semantic analysis of TF-IDF passages using a distributed randomised SVD.

Texts are sequences of term ids, with 0 for out-of-vocabulary terms. A passage is two consecutive
chunks of `CHUNK_SIZE` terms, so passages overlap by half. Their TF-IDF matrix `A` is never
materialised. Each pass sums `A'A X` over the partitions for a thin matrix `X`, which is initialised
randomly and converges to the leading right singular vectors (Halko, Martinsson and Tropp, "Finding
structure with randomness", SIAM Review 2011).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pagelake.llm.frames import Batches, sum_over_partitions
from pagelake.llm.words import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    sum_segments,
    get_text_bytes,
    iter_text_slices,
)

CHUNK_SIZE = 16

_OVERSAMPLING = 16
# Empty pseudo-passages for IDF smoothing, so a few uses do not make a term common in a small corpus.
_PRIOR_PASSAGES = 100
_SLICE_BYTES = 1 << 19
_CACHE_BLOCK_ROWS = 256


class Passages(NamedTuple):
    """Overlapping passages, stored as fixed-size chunks of term ids.

    Passage `i` spans `chunks[first_chunk[i]]` and the next chunk, starting at term `start[i]` of
    `text[i]`. Each text's chunks are padded with the id `vocabulary_size + 1`.
    """

    chunks: np.ndarray
    first_chunk: np.ndarray
    text: np.ndarray
    start: np.ndarray

    def sums(self, table: np.ndarray) -> np.ndarray:
        """Sum the rows of `table` indexed by each passage's term ids."""
        chunk_sums = _sum_gathered_rows(table, self.chunks)
        return chunk_sums[self.first_chunk] + chunk_sums[self.first_chunk + 1]

    def energies(self, idf: np.ndarray) -> np.ndarray:
        """Return the squared L2 norm of each passage's TF-IDF vector."""
        halves = self.chunks[self.first_chunk], self.chunks[self.first_chunk + 1]
        terms = np.sort(np.hstack(halves).astype(np.int32), axis=1).T.copy()
        # The k-th occurrence of a term adds 2k - 1 times its squared weight.
        multipliers = np.ones(terms.shape[1], np.float32)
        squared_idf = idf * idf
        squared_norms = squared_idf[terms[0]]
        for previous, term in zip(terms, terms[1:]):
            multipliers = np.where(term == previous, multipliers + 2, np.float32(1))
            squared_norms += multipliers * squared_idf[term]
        return squared_norms

    def gram_times(self, idf: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Return `A'A @ matrix`, where the rows of `A` are the passages' unit TF-IDF vectors."""
        products = self.sums(idf[:, None] * matrix) / self.energies(idf)[:, None]
        chunk_sums = np.zeros((len(self.chunks) + 1, matrix.shape[1]), np.float32)
        chunk_sums[self.first_chunk] = products
        chunk_sums[self.first_chunk + 1] += products

        # Arrange each term's chunk ids in fixed-size rows too, padded with the last, all-zero chunk.
        terms = self.chunks.ravel()
        counts = np.bincount(terms, minlength=len(idf))
        chunks_by_term = (
            np.argsort(terms, kind="stable")[counts[0] : len(terms) - counts[-1]]
            // CHUNK_SIZE
        )
        counts[[0, -1]] = 0
        row_counts = -(-counts // CHUNK_SIZE)
        sums = _sum_gathered_rows(
            chunk_sums,
            _pad_to_chunks(chunks_by_term, counts, row_counts, len(self.chunks)),
        )
        return idf[:, None] * sum_segments(
            sums, counts_to_offsets(row_counts), np.float32
        )


class LatentSpace(NamedTuple):
    """Per-term `idf` and `embedding`, the latent vector contributed by one occurrence."""

    idf: np.ndarray
    embedding: np.ndarray


def get_term_dtype(vocabulary_size: int) -> np.dtype:
    """Return the smallest dtype (at least uint16) for all term ids, including unknown and padding."""
    return np.promote_types(np.min_scalar_type(vocabulary_size + 1), np.uint16)


def split_passages(
    terms: np.ndarray, offsets: np.ndarray, vocabulary_size: int
) -> Passages:
    """Split concatenated texts into passages. Every non-empty text produces at least one."""
    sizes = np.diff(offsets)
    chunk_counts = np.maximum(-(-sizes // CHUNK_SIZE), 2 * (sizes > 0))
    passage_counts = np.maximum(chunk_counts - 1, 0)
    return Passages(
        _pad_to_chunks(terms, sizes, chunk_counts, vocabulary_size + 1),
        concat_ranges(counts_to_offsets(chunk_counts)[:-1], passage_counts),
        counts_to_segment_ids(passage_counts),
        CHUNK_SIZE * concat_ranges(np.zeros_like(passage_counts), passage_counts),
    )


def iter_term_slices(
    batches: Batches, vocabulary_size: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each batch slice with its packed `terms` as a flat array, and its row offsets."""
    dtype = get_term_dtype(vocabulary_size)
    for batch in iter_text_slices(batches, _SLICE_BYTES, "terms"):
        data, byte_offsets = get_text_bytes(batch["terms"])
        yield batch, data.view(dtype), byte_offsets // dtype.itemsize


def fit_latent_space(
    corpus: DataFrame,
    queries: Passages,
    vocabulary_size: int,
    rank: int,
    num_passes: int,
    seed: int,
) -> LatentSpace:
    """Fit a latent space on `queries` and all passages in the packed `terms` column of `corpus`.

    Both inputs get equal total weight, so a large corpus cannot dominate the directions that
    distinguish the queries. The corpus is read once for the IDF and `num_passes` times for the SVD.
    """
    num_terms = vocabulary_size + 2

    def iter_corpus_passages(batches: Batches) -> Iterator[Passages]:
        for _, term_ids, offsets in iter_term_slices(batches, vocabulary_size):
            yield split_passages(term_ids, offsets, vocabulary_size)

    def count_chunk_frequencies(batches: Batches) -> np.ndarray:
        """Count the chunks containing each term. The padding slot holds the passage count."""
        counts = np.zeros(num_terms)
        for passages in iter_corpus_passages(batches):
            sorted_terms = np.sort(passages.chunks.astype(np.int32), axis=1)
            distinct_terms = sorted_terms[
                np.diff(sorted_terms, axis=1, prepend=-1) != 0
            ]
            counts[:-1] += np.bincount(distinct_terms, minlength=num_terms)[:-1]
            counts[-1] += len(passages.text)
        return counts

    corpus = corpus.select("terms")
    counts = sum_over_partitions(corpus, count_chunk_frequencies, (num_terms,))
    corpus_size = max(counts[-1], 1)
    idf = np.log1p((corpus_size + _PRIOR_PASSAGES) / (counts + 1)).astype(np.float32)
    # Out-of-vocabulary terms only affect a passage's norm, where they get the lowest IDF.
    idf[0], idf[-1] = idf[1:-1].min(), 0

    def compute_gram_product(matrix: np.ndarray) -> np.ndarray:
        def compute_partition_product(batches: Batches) -> np.ndarray:
            products = (
                passages.gram_times(idf, matrix)
                for passages in iter_corpus_passages(batches)
            )
            return sum(products, np.zeros(matrix.shape))

        corpus_product = (
            sum_over_partitions(corpus, compute_partition_product, matrix.shape)
            / corpus_size
        )
        return corpus_product + queries.gram_times(idf, matrix) / len(queries.text)

    sketch = np.zeros((num_terms, min(rank + _OVERSAMPLING, vocabulary_size)))
    sketch[1:-1] = np.random.default_rng(seed).normal(size=sketch[1:-1].shape)
    for _ in range(num_passes):
        sketch[1:-1] = np.linalg.qr(sketch[1:-1])[0]
        sketch = compute_gram_product(sketch.astype(np.float32))
    basis = np.zeros((num_terms, min(rank, vocabulary_size)), np.float32)
    basis[1:-1] = np.linalg.svd(sketch[1:-1], full_matrices=False)[0][:, :rank]
    return LatentSpace(idf, idf[:, None] * basis)


def _pad_to_chunks(
    values: np.ndarray, sizes: np.ndarray, row_counts: np.ndarray, pad_value: int
) -> np.ndarray:
    """Pad each segment of `sizes[i]` values to `row_counts[i]` rows of width `CHUNK_SIZE`."""
    offsets = CHUNK_SIZE * counts_to_offsets(row_counts)
    padded = np.full(offsets[-1], pad_value, values.dtype)
    padded[concat_ranges(offsets[:-1], sizes)] = values
    return padded.reshape(-1, CHUNK_SIZE)


def _sum_gathered_rows(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Compute `table[indices].sum(axis=1)` in blocks, so the gathered values stay in CPU cache."""
    sums = np.empty((len(indices), table.shape[1]), table.dtype)
    for start in range(0, len(indices), _CACHE_BLOCK_ROWS):
        block = slice(start, start + _CACHE_BLOCK_ROWS)
        table.take(indices[block].T, axis=0).sum(axis=0, out=sums[block])
    return sums
