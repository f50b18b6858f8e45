"""Score document quality with kernel ridge regression on simple text statistics.

Random Fourier features approximate a Gaussian kernel over the statistics with a fixed-size linear
model (Rahimi and Recht, "Random features for large-scale kernel machines", NeurIPS 2007). Each
partition computes partial sums of the normal equations, so training uses all labelled rows and
solves only one small system. Isotonic regression on labels held out from the ridge fit then
calibrates the raw scores into probabilities.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.llm.frames import Batches, select_id_and_text, store, sum_over_partitions
from pagelake.llm.words import (
    is_between,
    is_one_of,
    is_space,
    counts_to_segment_ids,
    concat_ranges,
    sum_segments,
    split_words,
    get_text_bytes,
    iter_text_slices,
    rolling_hashes,
)

STATISTICS = (
    "log_words",
    "log_word_bytes",
    "log_line_words",
    "letter_share",
    "upper_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "long_word_share",
    "sentence_end_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
)
_CALIBRATION_SPLIT_MODULUS = 4
_BINS_PER_UNIT = 200


class FourierFeatures(NamedTuple):
    """Random Fourier feature map whose dot products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


class QualityModel(NamedTuple):
    """Feature map, ridge weights and the calibration knots that map raw scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    raw_knots: np.ndarray
    probability_knots: np.ndarray


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and the `statistics` of each full text, ordered as in `STATISTICS`.

    All statistics are 0 for a null or empty text.
    """

    def compute_batch_statistics(batches: Batches) -> Batches:
        for batch in iter_text_slices(batches):
            values = _compute_text_statistics(batch["text"]).astype(np.float32).ravel()
            vectors = pa.FixedSizeListArray.from_arrays(values, len(STATISTICS))
            statistics = vectors.cast(pa.list_(pa.float32()))
            yield pa.record_batch({"doc_id": batch["doc_id"], "statistics": statistics})

    return select_id_and_text(documents).mapInArrow(
        compute_batch_statistics, "doc_id LONG, statistics ARRAY<FLOAT>"
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    num_features: int = 384,
    bandwidth: float = 4.0,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to `labels` (`doc_id`, `quality` 0 or 1) on `compute_document_statistics` output.

    `num_features` is the number of random features, and `bandwidth` is the kernel bandwidth in
    standard deviations of the statistics. Labels with a null id, no matching document or a value
    other than 0 or 1 are ignored, and duplicate labels carry more weight. With no labels, every
    score is 0.5.
    """
    targets = labels.select("doc_id", F.col("quality").cast("double").alias("label"))
    is_calibration = (
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(_CALIBRATION_SPLIT_MODULUS))
        == 0
    )
    examples = store(
        statistics.join(targets.where(F.col("label").isin(0, 1)), "doc_id")
    )

    stddev_exprs = [
        F.stddev_pop(F.col("statistics")[index]) for index in range(len(STATISTICS))
    ]
    # The lower bound stops a near-constant statistic in the labelled data from dominating the rest.
    scale = np.array(
        [max(stddev or 0, 0.02) for stddev in examples.agg(*stddev_exprs).first()]
    )
    rng = np.random.default_rng(seed)
    features = FourierFeatures(
        rng.normal(size=(len(scale), num_features)) / (bandwidth * scale[:, None]),
        rng.uniform(0, 2 * np.pi, num_features),
    )

    def accumulate_normal_equations(batches: Batches) -> np.ndarray:
        sums = np.zeros((num_features, num_features + 1))
        for batch in batches:
            design_matrix = features(_to_statistics_matrix(batch))
            sums += design_matrix.T @ np.column_stack([design_matrix, batch["label"]])
        return sums

    sums = sum_over_partitions(
        examples.where(~is_calibration),
        accumulate_normal_equations,
        (num_features, num_features + 1),
    )
    # There is no intercept, so an out-of-distribution text gets a raw score near 0.
    weights = np.linalg.solve(
        sums[:, :-1] + l2_penalty * np.eye(num_features), sums[:, -1]
    )

    identity_knots = np.array([0.0, 1.0])
    raw_scores = _with_scores(
        examples.where(is_calibration),
        QualityModel(features, weights, identity_knots, identity_knots),
    )
    bins = (
        raw_scores.groupBy(F.round(F.col("score") * _BINS_PER_UNIT).cast("int"))
        .agg(F.sum("label"), F.count("*"))
        .collect()
    )
    # Pseudocounts (half a negative in the lowest bin, half a positive in the highest) preserve the
    # score ordering when there are few labels.
    counts = np.zeros((_BINS_PER_UNIT + 1, 2))
    counts[[0, -1]] = [[0, 0.5], [0.5, 0.5]] if bins or sums.any() else [0.5, 1]
    for index, num_positives, num_rows in bins:
        counts[index] += num_positives, num_rows
    nonempty_bins = np.flatnonzero(counts[:, 1])
    return QualityModel(
        features,
        weights,
        nonempty_bins / _BINS_PER_UNIT,
        fit_isotonic_regression(*counts[nonempty_bins].T),
    )


def score_statistics(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and `score`, the probability of quality 1, for each row of `statistics`."""
    return _with_scores(statistics.select("doc_id", "statistics"), model)


def score_quality(
    documents: DataFrame, labels: DataFrame, **fit_params: float
) -> DataFrame:
    """Fit a model on `labels` and return `doc_id` and `score` per row, scanning the texts once.

    A score depends only on the text. Rows with a null or duplicate id are scored like any other.
    """
    statistics = store(compute_document_statistics(documents))
    return score_statistics(
        statistics, fit_quality_model(statistics, labels, **fit_params)
    )


def fit_isotonic_regression(totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to `totals / weights` by pooling adjacent violators (PAVA)."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([totals, weights, np.ones(len(totals))]):
        while pools and pools[-1][0] / pools[-1][1] > pool[0] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pool_totals, pool_weights, pool_sizes = np.array(pools).T
    return np.repeat(pool_totals / pool_weights, pool_sizes.astype(int))


def _with_scores(df: DataFrame, model: QualityModel) -> DataFrame:
    """Replace the `statistics` column with `score`."""

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            raw_scores = model.features(_to_statistics_matrix(batch)) @ model.weights
            # Round off floating-point noise that depends on the row's position in its batch.
            scores = np.interp(
                raw_scores.round(9), model.raw_knots, model.probability_knots
            )
            yield batch.drop_columns("statistics").append_column(
                "score", pa.array(scores)
            )

    return df.mapInArrow(
        score_batches, df.drop("statistics").schema.add("score", "double")
    )


def _to_statistics_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))


def _compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text. Non-ASCII bytes count as letters."""
    data, byte_offsets = get_text_bytes(texts)
    words = split_words(texts, fold_ascii=True)
    word_counts = words.counts()
    word_lengths = words.ends - words.starts
    hashes = words.hashes()
    non_space_bytes = np.maximum(sum_segments(word_lengths, words.offsets), 1)

    def byte_fraction(mask: np.ndarray) -> np.ndarray:
        return sum_segments(mask, byte_offsets, np.int32) / non_space_bytes

    def word_mean(values: np.ndarray) -> np.ndarray:
        return sum_segments(values, words.offsets) / np.maximum(word_counts, 1)

    is_letter = is_between(words.data, "a", "z") | (data >= 0x80)
    is_digit = is_between(data, "0", "9")
    is_punctuation = is_one_of(data, ".,;:?'\"()-")
    line_counts = sum_segments(data == ord("\n"), byte_offsets, np.int32) + 1
    trigram_counts = np.maximum(word_counts - 2, 0)
    trigrams = rolling_hashes(hashes, 3)[
        concat_ranges(words.offsets[:-1], trigram_counts)
    ]
    distinct_word_ratio, top_word_ratio = _compute_diversity_ratios(hashes, word_counts)
    distinct_trigram_ratio, _ = _compute_diversity_ratios(trigrams, trigram_counts)
    return np.column_stack(
        [
            np.log1p(word_counts),
            np.log1p(word_mean(word_lengths)),
            np.log1p(word_counts / line_counts),
            byte_fraction(is_letter),
            byte_fraction(is_between(data, "A", "Z")),
            byte_fraction(is_digit),
            byte_fraction(is_punctuation),
            byte_fraction(~(is_letter | is_digit | is_punctuation | is_space(data))),
            word_mean(word_lengths <= 3),
            word_mean(word_lengths > 20),
            word_mean(is_one_of(data[words.ends - 1], ".!?")),
            distinct_word_ratio,
            top_word_ratio,
            np.where(trigram_counts > 0, distinct_trigram_ratio, word_counts > 0),
        ]
    )


def _compute_diversity_ratios(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct-hash ratio and the relative frequency of its most common hash."""
    composite_keys = counts_to_segment_ids(counts) << 32 | (hashes >> 32).view(np.int64)
    unique_keys, frequencies = np.unique(composite_keys, return_counts=True)
    max_frequencies = np.zeros(len(counts), np.int64)
    np.maximum.at(max_frequencies, unique_keys >> 32, frequencies)
    denominators = np.maximum(counts, 1)
    return (
        np.bincount(unique_keys >> 32, minlength=len(counts)) / denominators,
        max_frequencies / denominators,
    )
