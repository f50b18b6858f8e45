"""Find documents that contain benchmark items, verbatim or paraphrased.

The corpus and benchmark are split into passages and embedded in a shared latent semantic space
(see `latent_space`). Corpus passages are compared with benchmark passages by cosine similarity.
The text around each candidate is then verified against the full item, using their longest common
subsequence and whether the item's answer appears. Terms are lowercased alphanumeric sequences, so
matching ignores case, punctuation and whitespace.

The benchmark is searched in size-limited blocks, each with its own vocabulary and latent space.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pagelake.llm.frames import (
    Batches,
    select_id_and_text,
    store,
    stored_briefly,
    with_row_struct,
)
from pagelake.llm.latent_space import (
    CHUNK_SIZE,
    LatentSpace,
    Passages,
    split_passages,
    fit_latent_space,
    iter_term_slices,
    get_term_dtype,
)
from pagelake.llm.leak_checks import LeakRule, TermSequences, verify_leaks
from pagelake.llm.words import pack_segments, split_terms, iter_text_slices
from pagelake.operators.skew import join_summary

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "item_id": pa.int64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
        "cosine": pa.float64(),
    }
)
_NUM_TRAILING_TERMS = 3
_SCORES_PER_BATCH = 1 << 18
_TERMS_PER_BATCH = 1 << 16


class RetrievalConfig(NamedTuple):
    """Settings for retrieving candidates by cosine similarity in a `rank`-dimensional space.

    Cosine similarity approximates the fraction of shared terms, so `min_cosine` must be lower than
    the overlap thresholds in `LeakRule`.
    """

    rank: int = 128
    svd_passes: int = 2
    min_cosine: float = 0.35
    block_bytes: int = 256 << 10
    seed: int = 0


class _Candidates(NamedTuple):
    """Candidate matches: document `row`, `item` index, estimated `start` term and `cosine`."""

    row: np.ndarray
    item: np.ndarray
    start: np.ndarray
    cosine: np.ndarray


def find_leaks(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    answer_column: str | None = None,
    rule: LeakRule = LeakRule(),
    search: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """Return one row per document (`doc_id`, `text_hash`) and benchmark `item_id` it contains.

    `benchmark_df` has `item_id` and `text` columns. Answers come from `answer_column` and default
    to the item's last three terms. Each match has the best passage's `cosine`, the fraction of the
    item's terms found in order (`overlap`), and `has_answer`. Each row is evaluated on its own
    text, so IDs may be null or duplicated. Null or empty documents and items never match, and
    duplicate items count once.
    """
    texts_df = select_id_and_text(documents_df).withColumn(
        "text_hash", F.xxhash64("text")
    )
    answer = F.col(answer_column).cast("string") if answer_column else F.lit(None)
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"),
        "text",
        F.coalesce(answer, F.lit("")).alias("answer"),
    )
    blocks = _iter_benchmark_blocks(items_df, search.block_bytes, rule.min_terms)
    leak_dfs = [_search_block(texts_df, block, rule, search) for block in blocks]
    empty_df = documents_df.sparkSession.createDataFrame(_LEAK_SCHEMA.empty_table())
    return reduce(DataFrame.union, leak_dfs, empty_df).dropDuplicates(
        [*_DOCUMENT_KEYS, "item_id"]
    )


def build_contamination_report(
    documents_df: DataFrame, leaks_df: DataFrame
) -> DataFrame:
    """Report each row's `doc_id`, `contaminated` flag, `n_items` and highest-overlap leak."""
    leak_struct = F.struct("overlap", "has_answer", "item_id", "cosine")
    summary_df = leaks_df.groupBy(*_DOCUMENT_KEYS).agg(
        F.count("*").alias("n"), F.max(leak_struct).alias("leak")
    )
    keys_df = select_id_and_text(documents_df).select(
        "doc_id", F.xxhash64("text").alias("text_hash")
    )
    return join_summary(keys_df, summary_df, _DOCUMENT_KEYS, "left").select(
        "doc_id",
        F.col("n").isNotNull().alias("contaminated"),
        F.coalesce("n", F.lit(0)).alias("n_items"),
        "leak.*",
    )


def drop_contaminated(documents_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Drop rows whose text contains a benchmark item, leaving the rest unchanged."""
    keyed_df = with_row_struct(documents_df).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "row"
    )
    return join_summary(
        keyed_df, leaks_df.select(*_DOCUMENT_KEYS), _DOCUMENT_KEYS, "left_anti"
    ).select("row.*")


def _iter_benchmark_blocks(
    items_df: DataFrame, block_bytes: int, min_terms: int
) -> Iterator[pa.RecordBatch]:
    """Yield distinct items with at least `min_terms` terms, in blocks of about `block_bytes`."""
    items_df = store(items_df.where(F.col("text").isNotNull()).distinct())
    total_bytes = (
        items_df.agg(F.sum(F.octet_length("text") + F.octet_length("answer"))).first()[
            0
        ]
        or 0
    )
    num_blocks = -(-total_bytes // block_bytes)
    for block_id in range(num_blocks):
        block = items_df.where(
            F.pmod(F.xxhash64(*items_df.columns), F.lit(num_blocks)) == block_id
        ).toArrow()
        sorted_block = block.sort_by(
            [(name, "ascending") for name in block.column_names]
        )
        term_counts = split_terms(sorted_block["text"].combine_chunks()).counts()
        filtered_block = sorted_block.filter(term_counts >= max(min_terms, 1))
        yield from filter(len, filtered_block.combine_chunks().to_batches())


def _search_block(
    texts_df: DataFrame, block: pa.RecordBatch, rule: LeakRule, search: RetrievalConfig
) -> DataFrame:
    term_hashes = [split_terms(block[name]).hashes() for name in ("text", "answer")]
    vocabulary = pa.array(np.unique(np.concatenate(term_hashes)))
    vocab_size = len(vocabulary)

    def encode_terms(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        terms = split_terms(strings)
        term_ids = pc.index_in(terms.hashes(), vocabulary).fill_null(-1).to_numpy() + 1
        return term_ids.astype(get_term_dtype(vocab_size)), terms.offsets

    def encode_batches(batches: Batches) -> Batches:
        for batch in iter_text_slices(batches):
            yield batch.select(_DOCUMENT_KEYS).append_column(
                "terms", pack_segments(*encode_terms(batch["text"]))
            )

    items, answers = (
        TermSequences(*encode_terms(block[name])) for name in ("text", "answer")
    )
    answers, item_ids = (
        answers.or_end_of(items, _NUM_TRAILING_TERMS),
        block["item_id"].to_pylist(),
    )
    queries = split_passages(*items, vocab_size)

    def detect_leaks(space: LatentSpace, batches: Batches) -> Batches:
        for batch, terms, offsets in iter_term_slices(batches, vocab_size):
            passages = split_passages(terms, offsets, vocab_size)
            passage_idx, query_idx, cosines = _find_similar_pairs(
                passages, queries, space, search.min_cosine
            )
            starts = passages.start[passage_idx] - queries.start[query_idx]
            candidates = _Candidates(
                passages.text[passage_idx], queries.text[query_idx], starts, cosines
            )
            matches = _verify_candidates(
                candidates,
                TermSequences(terms, offsets),
                items,
                answers,
                space.idf,
                rule,
            )
            leaks = [
                (
                    *[batch[name][row_idx].as_py() for name in _DOCUMENT_KEYS],
                    item_ids[item_idx],
                    *metrics,
                )
                for (row_idx, item_idx), metrics in matches.items()
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(leaks, pa.struct(_LEAK_SCHEMA))
            )

    encoded_df = texts_df.mapInArrow(
        encode_batches, "doc_id LONG, text_hash LONG, terms BINARY"
    )
    with stored_briefly(encoded_df) as corpus_df:
        space = fit_latent_space(
            corpus_df, queries, vocab_size, search.rank, search.svd_passes, search.seed
        )
        return store(
            corpus_df.mapInArrow(
                partial(detect_leaks, space), from_arrow_schema(_LEAK_SCHEMA)
            )
        )


def _find_similar_pairs(
    passages: Passages, queries: Passages, space: LatentSpace, min_cosine: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return passage indices, query indices and cosines for similar pairs in the latent space."""
    eps = np.float32(1e-12)
    query_vectors = queries.sums(space.embedding)
    query_norms = np.linalg.norm(query_vectors, axis=1) + eps
    retained_ratios = query_norms / np.sqrt(queries.energies(space.idf))
    # A short query covers only part of a passage, so scale its threshold down.
    coverage = queries.sums((space.idf[:, None] > 0).astype(np.float32))[:, 0] / (
        2 * CHUNK_SIZE
    )
    thresholds = min_cosine * np.sqrt(coverage)
    scaled_queries = (query_vectors / (query_norms * thresholds)[:, None]).T

    vectors = passages.sums(space.embedding)
    original_norms = np.sqrt(passages.energies(space.idf))
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors)) + eps
    batch_size = max(1, _SCORES_PER_BATCH // len(thresholds))
    hits = [np.zeros(0, np.int64)]
    scores = [np.zeros(0)]
    for start in range(0, len(vectors), batch_size):
        batch_scores = (
            vectors[start : start + batch_size]
            / norms[start : start + batch_size, None]
        ) @ scaled_queries
        batch_hits = np.flatnonzero(batch_scores >= 1)
        hits.append(start * len(thresholds) + batch_hits)
        scores.append(batch_scores.ravel()[batch_hits])
    passage_idx, query_idx = np.divmod(np.concatenate(hits), len(thresholds))
    # A passage that is poorly represented in the latent space could match on a single shared term,
    # so assume its projection retains at least the same fraction of its norm as the query's does.
    discount = np.minimum(
        norms[passage_idx] / (original_norms[passage_idx] * retained_ratios[query_idx]),
        1,
    )
    is_similar = (score_ratios := np.concatenate(scores) * discount) >= 1
    return (
        passage_idx[is_similar],
        query_idx[is_similar],
        (score_ratios * thresholds[query_idx])[is_similar],
    )


def _verify_candidates(
    candidates: _Candidates,
    texts: TermSequences,
    items: TermSequences,
    answers: TermSequences,
    idf: np.ndarray,
    rule: LeakRule,
) -> dict[tuple[int, int], tuple[float, bool, float]]:
    """Return the best (overlap, has_answer, cosine) for each (row, item) confirmed as a leak."""
    # Passages of a long item give nearly the same start offset, so deduplicate before verifying.
    row_idx, item_idx, start, cosine = candidates
    dedup_keys = np.column_stack(
        [row_idx, item_idx, start // (items.sizes()[item_idx] // 8 + 1)]
    )
    order = np.lexsort([-cosine, *dedup_keys.T])
    unique_idx = order[np.diff(dedup_keys[order], axis=0, prepend=-1).any(axis=1)]
    row_idx, item_idx, start, cosine = (column[unique_idx] for column in candidates)

    # Pad the window: the item may be offset by a passage either way, or longer if paraphrased.
    item_length = items.sizes()[item_idx]
    padding = 2 * CHUNK_SIZE + item_length // 4 + answers.sizes()[item_idx]
    window_start, window_end = texts.offsets[row_idx] + np.clip(
        [start - padding, start + item_length + padding], 0, texts.sizes()[row_idx]
    )
    best_matches: dict[tuple[int, int], tuple[float, bool, float]] = {}
    batch_ids = np.cumsum(item_length + 2 * padding) // _TERMS_PER_BATCH
    for batch in np.split(
        np.arange(len(row_idx)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        windows = TermSequences.cut(texts.terms, window_start[batch], window_end[batch])
        items_and_answers = items.take(item_idx[batch]), answers.take(item_idx[batch])
        for index, overlap, has_answer in verify_leaks(
            *items_and_answers, windows, idf, rule
        ):
            key = (row_idx[batch[index]], item_idx[batch[index]])
            similarity = float(cosine[batch[index]])
            best_matches[key] = max(
                best_matches.get(key, ()), (overlap, has_answer, round(similarity, 3))
            )
    return best_matches
