"""Remove duplicate passages from a corpus, found by level-wise doubling of the window length.

A window of words can be a duplicate only if all its subwindows are. Short windows are therefore
counted first, and only the duplicates are doubled in length and counted again, until they reach
the full length or no candidates remain. Each level processes the previous level's candidates.

At the first level, a full window is represented by its minimizer: the subwindow with the smallest
hash. Identical windows have the same minimizer, so no duplicate is missed, and adjacent windows
usually share one, so only a small fraction of the subwindows has to be shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.llm.frames import (
    Batches,
    hint_shuffle_hash,
    select_id_and_text,
    store,
    with_row_struct,
)
from pagelake.llm.words import (
    TokenizedTexts,
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    pack_segments,
    concat_ranges,
    sum_segments,
    split_words,
    get_text_bytes,
    iter_text_slices,
    rolling_hashes,
)

_PASSAGE_SCHEMA = "doc_id LONG, first INT, words INT, text STRING"
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def find_repeated_spans(
    documents: DataFrame, window_size: int = 35, min_length: int = 8
) -> DataFrame:
    """Return the spans (`doc_id`, zero-based `first` word, number of `words`) of duplicate windows.

    Words are delimited by ASCII whitespace. A window is `window_size` consecutive words of a
    document, and is a duplicate if the same words occur at any other position, including in the
    same document. A span is a run of such windows and may overlap the next span. Windows are
    compared by a 96-bit hash. `min_length` is the minimum subwindow length to count; it affects
    only performance.

    Rows with a null id are ignored. Duplicate rows count as duplicate text.
    """
    if window_size < 1 or min_length < 1:
        raise ValueError("A window must hold at least one word.")
    lengths = [window_size]
    while lengths[0] > 1 and (half := -(-lengths[0] // 2)) >= min_length:
        lengths.insert(0, half)

    passages = select_id_and_text(documents, F.lit(0).alias("first")).where(
        F.col("doc_id").isNotNull()
    )
    for level, length in enumerate(lengths, 1):
        candidates = _filter_candidate_passages(passages, lengths[:level], window_size)
        passages = store(
            candidates if length < window_size else candidates.drop("text")
        )
        if passages.isEmpty():
            break
    return passages.select("doc_id", "first", "words")


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove `spans` and return `doc_id`, `n_words`, `n_removed` and `kept_text` per input row.

    The remaining words are joined by single spaces. A null or blank text has no words and yields an
    empty string. Rows with the same id share their spans, and rows with a null id keep every word.
    """

    def remove_from_batches(batches: Batches) -> Batches:
        for batch in iter_text_slices(batches):
            words = split_words(batch["text"])
            keep_mask = ~_build_span_mask(words, batch["spans"])
            kept_counts = sum_segments(keep_mask, words.offsets, np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts(),
                    "n_removed": words.counts() - kept_counts,
                    "kept_text": _join_kept_words(words, keep_mask, kept_counts),
                }
            )

    joined = _with_spans(select_id_and_text(documents), spans)
    return joined.mapInArrow(
        remove_from_batches,
        "doc_id LONG, n_words LONG, n_removed LONG, kept_text STRING",
    )


def drop_repeated_passages(documents: DataFrame, window_size: int = 35) -> DataFrame:
    """Return `documents` with the spans from `find_repeated_spans` removed from `text`.

    Each span is removed from the start of its first word to the end of its last, which preserves
    the surrounding lines and paragraphs. Rows left blank by the removal are dropped. Rows with no
    spans are unchanged, even if their text is null or empty. Rows with the same id share spans.
    """

    @F.arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        slices = iter_text_slices([pa.record_batch({"text": texts, "spans": spans})])
        return pa.concat_arrays(
            [_remove_covered_words(batch["text"], batch["spans"]) for batch in slices]
        )

    has_spans = F.col("spans").isNotNull()
    input_text = F.when(has_spans, F.col("text")).otherwise("")
    updated_row = F.when(
        has_spans, F.col("row").withField("text", F.col("kept"))
    ).otherwise(F.col("row"))
    return (
        _with_spans(
            with_row_struct(documents), find_repeated_spans(documents, window_size)
        )
        .withColumn("kept", remove_spans_udf.asNondeterministic()(input_text, "spans"))
        .where(~has_spans | F.col("kept").rlike(r"\S"))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "words")).alias("spans")
    )
    return texts.join(hint_shuffle_hash(spans_by_doc), "doc_id", "left")


def _filter_candidate_passages(
    passages: DataFrame, lengths: list[int], window_size: int
) -> DataFrame:
    """Prune passages to the runs of windows whose `lengths[-1]`-word subwindow is a duplicate."""

    def hash_subwindows(batches: Batches) -> Batches:
        for batch in iter_text_slices(batches):
            words = split_words(batch["text"])
            hashes = words.hashes()
            is_selected = np.zeros(len(hashes), bool)
            is_selected[
                _select_subwindows(
                    _get_window_starts(words, window_size), hashes, lengths, window_size
                )
            ] = True
            starts = np.flatnonzero(is_selected)
            row_indices = np.searchsorted(words.offsets, starts, "right") - 1
            yield pa.record_batch(
                {
                    "hash": rolling_hashes(hashes, lengths[-1])[starts].view(np.int64),
                    "check": _compute_verification_hashes(
                        hashes, starts, lengths[-1], window_size
                    ),
                    "doc_id": batch["doc_id"].take(row_indices),
                    "first": batch["first"].take(row_indices),
                    "place": (starts - words.offsets[row_indices]).astype(np.int32),
                }
            )

    def prune_passages(batches: Batches) -> Batches:
        for batch in iter_text_slices(batches):
            words = split_words(batch["text"])
            row_indices, positions = _flatten_lists(batch["unique"])
            unique_starts = words.offsets[row_indices] + positions
            # A text that shares its id with a longer one also receives out-of-range positions.
            is_unique = np.zeros(len(words.starts), bool)
            is_unique[unique_starts[unique_starts < words.offsets[row_indices + 1]]] = (
                True
            )
            starts = _get_window_starts(words, window_size)
            candidate_starts = starts[
                ~is_unique[
                    _select_subwindows(starts, words.hashes(), lengths, window_size)
                ]
            ]
            yield _merge_windows_into_passages(
                batch, words, candidate_starts, window_size
            )

    # Finding the unique subwindows avoids a join on the hash: partial aggregation reduces a hot key
    # to one row per task before the shuffle, and it is then filtered out.
    unique_subwindows = store(
        passages.mapInArrow(
            hash_subwindows, "hash LONG, check INT, doc_id LONG, first INT, place INT"
        )
        .groupBy("hash", "check")
        .agg(
            F.count("*").alias("n"),
            *[F.min(c).alias(c) for c in ("doc_id", "first", "place")],
        )
        .where(F.col("n") == 1)
        .repartition("doc_id", "first")
        .groupBy("doc_id", "first")
        .agg(F.sort_array(F.collect_list("place")).alias("unique"))
    )
    joined = passages.join(
        hint_shuffle_hash(unique_subwindows), ["doc_id", "first"], "left"
    )
    return joined.mapInArrow(prune_passages, _PASSAGE_SCHEMA)


def _get_window_starts(words: TokenizedTexts, window_size: int) -> np.ndarray:
    return concat_ranges(
        words.offsets[:-1], np.maximum(words.counts() - window_size + 1, 0)
    )


def _select_subwindows(
    starts: np.ndarray, hashes: np.ndarray, lengths: list[int], window_size: int
) -> np.ndarray:
    """Return the start of each window's representative subwindow, based only on its own words."""
    seed_hashes = rolling_hashes(hashes, lengths[0])
    minimizers = seed_hashes & ~_LOW_32_BITS_MASK | np.arange(
        len(seed_hashes), dtype=np.uint64
    )
    num_covered = 1
    num_subwindows = window_size - lengths[0] + 1
    while step := min(num_covered, num_subwindows - num_covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        num_covered += step
    offsets = (minimizers[starts] & _LOW_32_BITS_MASK).view(np.int64) - starts
    # Extend the subwindow to the right if it still fits in the full window, otherwise to the left.
    for length, next_length in zip(lengths, lengths[1:]):
        left_offsets = np.maximum(offsets + length - next_length, 0)
        offsets = np.where(offsets + next_length <= window_size, offsets, left_offsets)
    return starts + offsets


def _compute_verification_hashes(
    hashes: np.ndarray, starts: np.ndarray, length: int, window_size: int
) -> np.ndarray:
    """Compute a second hash for full windows. A subwindow collision only retains a candidate."""
    if length < window_size:
        return np.zeros(len(starts), np.int32)
    return rolling_hashes(mix64(hashes), length)[starts].astype(np.int32)


def _merge_windows_into_passages(
    batch: pa.RecordBatch, words: TokenizedTexts, starts: np.ndarray, window_size: int
) -> pa.RecordBatch:
    """Merge each run of consecutive windows within a text into one passage."""
    row_indices = np.searchsorted(words.offsets, starts, "right") - 1
    run_starts = np.flatnonzero(np.diff(starts + row_indices, prepend=-2) != 1)
    word_counts = np.diff(run_starts, append=len(starts)) + window_size - 1
    row_indices = row_indices[run_starts]
    passage_starts = starts[run_starts]
    byte_lengths = (
        words.ends[passage_starts + word_counts - 1] - words.starts[passage_starts]
    )
    text_bytes = words.data[concat_ranges(words.starts[passage_starts], byte_lengths)]
    doc_positions = (
        batch["first"].to_numpy()[row_indices]
        + passage_starts
        - words.offsets[row_indices]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "first": doc_positions.astype(np.int32),
            "words": word_counts.astype(np.int32),
            "text": pack_segments(text_bytes, counts_to_offsets(byte_lengths)).view(
                pa.string()
            ),
        }
    )


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column into parent row indices and elements. Null lists count as empty."""
    return (
        counts_to_segment_ids(pc.list_value_length(lists).fill_null(0).to_numpy()),
        lists.flatten(),
    )


def _build_span_mask(words: TokenizedTexts, spans: pa.Array) -> np.ndarray:
    row_indices, flat_spans = _flatten_lists(spans)
    span_starts = words.offsets[row_indices] + flat_spans.field("first")
    start_counts, end_counts = (
        np.bincount(
            np.minimum(boundaries, words.offsets[row_indices + 1]),
            minlength=len(words.starts) + 1,
        )
        for boundaries in (span_starts, span_starts + flat_spans.field("words"))
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _remove_covered_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the words covered by `spans` and the whitespace between adjacent covered words."""
    words = split_words(texts)
    byte_offsets = get_text_bytes(texts)[1]
    covered_indices = np.flatnonzero(_build_span_mask(words, spans))
    # Leave a gap in the numbering between texts so that no removal crosses a text boundary.
    positions = covered_indices + counts_to_segment_ids(words.counts())[covered_indices]
    deltas = np.zeros(len(words.data) + 1, np.int8)
    deltas[words.starts[covered_indices[np.diff(positions, prepend=-2) != 1]]] += 1
    deltas[words.ends[covered_indices[np.diff(positions, append=-2) != 1]]] -= 1
    keep_mask = np.cumsum(deltas[:-1], dtype=np.int8) == 0
    byte_lengths = sum_segments(keep_mask, byte_offsets, np.int64)
    return pack_segments(words.data[keep_mask], counts_to_offsets(byte_lengths)).view(
        pa.string()
    )


def _join_kept_words(
    words: TokenizedTexts, keep_mask: np.ndarray, kept_counts: np.ndarray
) -> pa.Array:
    """Join each text's remaining words with single spaces."""
    boundaries = np.append(np.column_stack([words.starts, words.ends]), len(words.data))
    words_and_gaps = pack_segments(words.data, boundaries).view(pa.string())
    kept_words = words_and_gaps.take(2 * np.flatnonzero(keep_mask))
    return pc.binary_join(
        pa.ListArray.from_arrays(counts_to_offsets(kept_counts), kept_words), " "
    )
