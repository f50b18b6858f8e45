"""Check whether a text span leaks a benchmark item. Texts are sequences of term ids."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from pagelake.llm.words import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    sum_segments,
)


class LeakRule(NamedTuple):
    """Thresholds for classifying a match as a leak.

    A text must contain at least `min_terms` of an item's terms in order, so shorter items never
    match. The match must include `verbatim_run` consecutive terms, or cover `min_overlap` of the
    item, or `min_overlap_with_answer` if the answer is also present. Common words align by chance,
    so in the last two cases the shared terms must also make up `min_weight` of the item's total IDF.
    """

    min_terms: int = 8
    verbatim_run: int = 13
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    min_weight: float = 0.45

    def holds(
        self,
        match_count: np.ndarray,
        item_size: np.ndarray,
        idf_coverage: np.ndarray,
        has_answer: np.ndarray,
        has_run: np.ndarray,
    ) -> np.ndarray:
        """Return whether each item's match statistics meet the leak thresholds."""
        required_overlap = np.where(
            has_answer, self.min_overlap_with_answer, self.min_overlap
        )
        is_paraphrase = (match_count / item_size >= required_overlap) & (
            idf_coverage >= self.min_weight
        )
        return (match_count >= self.min_terms) & (has_run | is_paraphrase)


class TermSequences(NamedTuple):
    """Concatenated term sequences, where text `i` is `terms[offsets[i]:offsets[i + 1]]`."""

    terms: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(
        cls, terms: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> TermSequences:
        """Build sequences from the slices `terms[starts[i]:ends[i]]`."""
        return cls(
            terms[concat_ranges(starts, ends - starts)],
            counts_to_offsets(ends - starts),
        )

    def sizes(self) -> np.ndarray:
        """Return the number of terms in each text."""
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> TermSequences:
        """Return the texts at the given indices."""
        return self.cut(self.terms, self.offsets[indices], self.offsets[indices + 1])

    def listed(self, index: int) -> list[int]:
        """Return the terms of one text as a list."""
        return self.terms[self.offsets[index] : self.offsets[index + 1]].tolist()

    def or_end_of(self, fallback: TermSequences, count: int) -> TermSequences:
        """Return a copy with each empty text set to the last `count` terms of its `fallback` text."""
        texts = [
            self.listed(i) or fallback.listed(i)[-count:]
            for i in range(len(self.offsets) - 1)
        ]
        return TermSequences(
            np.concatenate(texts).astype(int), counts_to_offsets(list(map(len, texts)))
        )


def verify_leaks(
    items: TermSequences,
    answers: TermSequences,
    texts: TermSequences,
    idf: np.ndarray,
    rule: LeakRule,
) -> Iterator[tuple[int, float, bool]]:
    """Yield `(index, overlap, has_answer)` for each text that leaks its corresponding item.

    Unordered overlap is an upper bound on ordered overlap. A vectorised prefilter on that bound
    skips the exact comparison for most texts without changing the results.
    """
    num_terms = 1 + max(
        int(seqs.terms.max(initial=0)) for seqs in (items, answers, texts)
    )
    is_present = np.zeros(len(texts.offsets) * num_terms, bool)
    is_present[counts_to_segment_ids(texts.sizes()) * num_terms + texts.terms] = True
    item_hits, answer_hits = (
        is_present[counts_to_segment_ids(seqs.sizes()) * num_terms + seqs.terms]
        for seqs in (items, answers)
    )
    cumulative_hits = counts_to_offsets(item_hits)
    run_length = rule.verbatim_run
    is_run_start = np.zeros(len(item_hits), bool)
    is_run_start[
        np.flatnonzero(
            cumulative_hits[run_length:] - cumulative_hits[:-run_length] == run_length
        )
    ] = True
    weights = idf[items.terms]
    idf_coverage = sum_segments(weights * item_hits, items.offsets) / sum_segments(
        weights, items.offsets
    )
    is_candidate = rule.holds(
        np.diff(cumulative_hits[items.offsets]),
        items.sizes(),
        idf_coverage,
        sum_segments(answer_hits, answers.offsets) == answers.sizes(),
        sum_segments(is_run_start, items.offsets, bool),
    )

    for index in np.flatnonzero(is_candidate):
        item, answer, text = (seqs.listed(index) for seqs in (items, answers, texts))
        lcs_length = compute_lcs_length(item, text)
        has_answer = lcs_length >= rule.min_terms and tuple(answer) in _extract_ngrams(
            text, len(answer)
        )
        has_run = lcs_length >= run_length and not _extract_ngrams(
            item, run_length
        ).isdisjoint(_extract_ngrams(text, run_length))
        if rule.holds(lcs_length, len(item), idf_coverage[index], has_answer, has_run):
            yield index, lcs_length / len(item), has_answer


def compute_lcs_length(item: Sequence[int], passage: Sequence[int]) -> int:
    """Return the length of the longest common subsequence, using one bit per term of `item`.

    See Crochemore, Iliopoulos, Pinzon and Reid, "A fast and practical bit-vector algorithm for the
    longest common subsequence problem", Information Processing Letters 2001.
    """
    position_masks: dict[int, int] = {}
    for position, term in enumerate(item):
        position_masks[term] = position_masks.get(term, 0) | 1 << position
    unmatched = full_mask = (1 << len(item)) - 1
    for mask in filter(None, map(position_masks.get, passage)):
        unmatched = ((unmatched + (unmatched & mask)) | (unmatched & ~mask)) & full_mask
    return len(item) - unmatched.bit_count()


def _extract_ngrams(terms: list[int], length: int) -> set[tuple[int, ...]]:
    return set(zip(*[terms[shift:] for shift in range(length)]))
