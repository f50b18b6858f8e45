"""Word-based language identification with backoff to character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is scored by the mean log frequency of its longest known character n-grams.
A feature missing from a language gets a fixed low value (Jauhiainen, Lindén and Jauhiainen,
"HeLI, a word-based backoff method for language identification", VarDial 2016).

There is always a best match, even for a language absent from the training data. Such texts are
detected by their word frequencies, which are far lower than expected for the predicted language.

A word is a lower-cased run of letters and marks.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagelake.llm.frames import Batches, store, with_row_struct
from pagelake.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    counts_to_segment_ids,
    pack_segments,
    concat_ranges,
    sum_segments,
    split_terms,
    get_text_bytes,
    iter_text_slices,
)
from pagelake.operators.skew import join_summary

UNDETERMINED = "und"
MAX_MODEL_ROWS = 20_000_000

_WORD_NGRAM_LENGTH = 0
# Smoothing prior worth about three typical words, so a few rare words do not get a text rejected.
_PRIOR_GAIN = 15
# Vocabulary size at which a language's expected gain is discounted by half.
_HALF_COVERAGE_VOCABULARY_SIZE = 100
# In these scripts a run of letters is a whole phrase, which is expected to be out of vocabulary.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}]"
)
_SLICE_BYTES = 1 << 21
_PREDICTION_SCHEMA = "STRUCT<lang: STRING, score: DOUBLE>"


class FeatureTable(NamedTuple):
    """Sparse lookup table of per-language gains, keyed by feature hash.

    Feature `i` has hash `hashes[i]` and entries `offsets[i]` to `offsets[i + 1]`. An entry's gain
    is the feature's log frequency in that language minus the value for a missing feature.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def mean_gains(
        self, hashes: np.ndarray, group_ids: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Return the mean gain of known features per group and language, or 0 if none are known."""
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        is_known = self.hashes[indices] == hashes
        indices = indices[is_known]
        group_ids = group_ids[is_known]
        counts = self.offsets[indices + 1] - self.offsets[indices]
        entries = concat_ranges(self.offsets[indices], counts)
        flat_indices = np.repeat(group_ids, counts) * shape[1] + self.languages[entries]
        sums = np.bincount(
            flat_indices, self.gains[entries], shape[0] * shape[1]
        ).reshape(shape)
        return sums / np.maximum(np.bincount(group_ids, minlength=shape[0]), 1)[:, None]


class LanguageModel(NamedTuple):
    """Sorted `languages` and one feature table per n-gram length, with length 0 for whole words.

    `usual_gains` holds each language's expected whole-word gain per word of unseen text.
    """

    languages: list[str]
    tables: dict[int, FeatureTable]
    usual_gains: np.ndarray


def fit_language_model(
    examples: DataFrame, max_ngram_length: int = 5, features_per_table: int = 20_000
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns, ignoring rows where either is null.

    All words and n-grams are counted. To bound the model size, only the `features_per_table` most
    frequent are kept per language and length; rarer words are scored by their n-grams. Raises
    `ValueError` above `MAX_MODEL_ROWS` entries, which takes over 160 languages by default.
    """
    word_counts = store(_count_words(examples))
    padded = F.concat(F.lit(" "), "feature", F.lit(" "))
    # A lookahead finds overlapping n-grams in one pass, regardless of word length.
    ngrams = F.regexp_extract_all(padded, F.format_string("(?=(.{%d}))", "length"), 1)
    features = store(
        word_counts.withColumn(
            "length", F.explode(F.sequence(F.lit(1), F.lit(max_ngram_length)))
        )
        .withColumn("feature", F.explode(ngrams))
        .where(F.col("feature") != " ")
        .groupBy("lang", "length", "feature")
        .agg(F.sum("count").alias("count"))
        .unionByName(word_counts.withColumn("length", F.lit(_WORD_NGRAM_LENGTH)))
    )
    top_features = store(_select_top_features(features, features_per_table))
    if top_features.count() > MAX_MODEL_ROWS:
        raise ValueError(
            "The model is too large to send to tasks; lower features_per_table."
        )

    entries = top_features.toArrow()
    languages = sorted(pc.unique(entries["lang"]).to_pylist())
    tables = {
        length: _build_feature_table(
            entries.filter(pc.field("length") == length), languages
        )
        for length in pc.unique(entries["length"]).to_pylist()
    }
    return LanguageModel(
        languages, tables, _estimate_expected_gains(entries, languages)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, the predicted `lang_pred` and a `score` from 0 to 1 for each input `row`.

    Predictions depend only on the text, so ids may be null or duplicated. The result is `und` with
    score 0 if the text is null or has no letters, or if the model has no languages. Ties are broken
    alphabetically.

    The score is the product of the language's posterior, the fraction of words with a known
    feature, and the fraction of the expected gain that whole words reach in any language. Unseen
    scripts score 0, untrained languages in a known script low, and mixes of trained languages high.
    """

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict_udf(texts: pa.Array) -> pa.Array:
        # Scoring allocates a words-by-languages matrix, so use smaller slices for more languages.
        slice_bytes = _SLICE_BYTES // max(1, len(model.languages) // 4)
        slices = iter_text_slices([pa.record_batch({"text": texts})], slice_bytes)
        return pa.concat_arrays(
            [_predict_languages(batch["text"], model) for batch in slices]
        )

    return (
        with_row_struct(documents)
        .withColumn("verdict", predict_udf.asNondeterministic()("text"))
        .select(
            "doc_id", F.col("verdict.lang").alias("lang_pred"), "verdict.score", "row"
        )
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the input rows that score at least `min_score` in one of `languages` (default: any)."""
    is_allowed = F.col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    predictions = identify_languages(documents, model)
    return predictions.where(is_allowed & (F.col("score") >= min_score)).select("row.*")


def _count_words(examples: DataFrame) -> DataFrame:
    """Count words per language, returning `lang`, `feature` (the word) and `count`."""

    def count_partition(batches: Batches) -> Batches:
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            vocabulary, word_ids, offsets = _build_vocabulary(batch["text"])
            langs = batch["lang"].dictionary_encode()
            lang_ids = np.repeat(
                langs.indices.to_numpy().astype(np.int64), np.diff(offsets)
            )
            pairs, counts = np.unique(lang_ids << 32 | word_ids, return_counts=True)
            lang = langs.dictionary.take(pairs >> 32)
            word = vocabulary.take(pairs & 0xFFFFFFFF)
            yield pa.record_batch({"lang": lang, "feature": word, "count": counts})

    return (
        examples.select(F.col("lang").cast("string"), F.col("text").cast("string"))
        .dropna()
        .mapInArrow(count_partition, "lang STRING, feature STRING, count LONG")
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
    )


def _select_top_features(features: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` features per language and length, with `count` and `frequency`.

    Each table's cutoff comes from a histogram of counts, so no task sorts a whole vocabulary. The
    bins are salted with a hash to avoid skew, because nearly all features may have the same count.
    """
    table_keys = ["lang", "length"]
    bin_keys = ["count", "lot"]
    features = features.withColumn("lot", F.pmod(F.xxhash64("feature"), F.lit(64)))
    table_window = Window.partitionBy(*table_keys)
    count_window = table_window.orderBy(F.desc("count"), "lot")
    cutoffs = (
        features.groupBy(*table_keys, *bin_keys)
        .agg(F.count("*").alias("features"))
        .withColumn("before", F.sum("features").over(count_window) - F.col("features"))
        .withColumn(
            "total", F.sum(F.col("features") * F.col("count")).over(table_window)
        )
        .where(F.col("before") < limit)
    )
    bin_window = Window.partitionBy(*table_keys, *bin_keys).orderBy("feature")
    return (
        join_summary(features, cutoffs, [*table_keys, *bin_keys])
        .withColumn("rank", F.col("before") + F.row_number().over(bin_window))
        .where(F.col("rank") <= limit)
        .select(
            *table_keys,
            "feature",
            "count",
            (F.col("count") / F.col("total")).alias("frequency"),
        )
    )


def _build_feature_table(entries: pa.Table, languages: list[str]) -> FeatureTable:
    hashes = _as_single_words(entries["feature"].combine_chunks()).hashes()
    order = np.argsort(hashes, kind="stable")
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    gains = _compute_gains(entries["frequency"].to_numpy())
    lang_ids = pc.index_in(entries["lang"], pa.array(languages)).to_numpy()
    return FeatureTable(
        unique_hashes, counts_to_offsets(counts), lang_ids[order], gains[order]
    )


def _compute_gains(frequencies: np.ndarray) -> np.ndarray:
    """Compute log gains over a missing feature, which gets 1/4 of the table's lowest frequency."""
    return np.log(4 * frequencies / frequencies.min(initial=1)).astype(np.float32)


def _estimate_expected_gains(entries: pa.Table, languages: list[str]) -> np.ndarray:
    """Estimate each language's mean word gain by leave-one-out, so words seen once contribute 0.

    Duplicates of a few texts repeat every word, so the estimate is reduced for small vocabularies.
    """
    words = entries.filter(pc.field("length") == _WORD_NGRAM_LENGTH)
    frequencies = words["frequency"].to_numpy()
    is_repeated = words["count"].to_numpy() > 1
    lang_ids = pc.index_in(words["lang"], pa.array(languages, pa.string())).to_numpy()
    means = np.bincount(
        lang_ids,
        frequencies * _compute_gains(frequencies) * is_repeated,
        len(languages),
    )
    vocabulary_sizes = np.bincount(lang_ids, minlength=len(languages))
    # Round off floating-point noise that depends on the order of the entries.
    return (
        means * vocabulary_sizes / (vocabulary_sizes + _HALF_COVERAGE_VOCABULARY_SIZE)
    ).round(6)


def _as_single_words(strings: pa.Array) -> TokenizedTexts:
    data, byte_offsets = get_text_bytes(strings)
    return TokenizedTexts(
        data, byte_offsets[:-1], byte_offsets[1:], np.arange(len(byte_offsets))
    )


def _build_vocabulary(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, the vocabulary id of each occurrence, and the text offsets."""
    words = split_terms(texts, digits=False)
    encoded = pa.array(words.hashes()).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    positions = np.empty(len(encoded.dictionary), np.int64)
    positions[word_ids] = np.arange(len(word_ids))
    lengths = words.ends[positions] - words.starts[positions]
    vocabulary = pack_segments(
        words.data[concat_ranges(words.starts[positions], lengths)],
        counts_to_offsets(lengths),
    )
    return vocabulary.cast(pa.string()), word_ids, words.offsets


def _extract_ngrams(words: pa.Array, length: int) -> TokenizedTexts:
    """Return the character n-grams of each word, after padding it with a space on both sides."""
    data, byte_offsets = get_text_bytes(
        pc.binary_join_element_wise(" ", words, " ", "")
    )
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    word_offsets = np.searchsorted(char_offsets, byte_offsets)
    counts = np.maximum(np.diff(word_offsets) - length + 1, 0)
    starts = concat_ranges(word_offsets[:-1], counts)
    return TokenizedTexts(
        data,
        char_offsets[starts],
        char_offsets[starts + length],
        counts_to_offsets(counts),
    )


def _compute_word_gains(
    vocabulary: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's gains at its first matching backoff level, and a whole-word match mask."""
    gains = np.zeros((len(vocabulary), len(model.languages)))
    unmatched_ids = np.arange(len(vocabulary))
    is_whole_word = np.zeros(len(vocabulary), bool)
    for length in sorted(
        model.tables, key=lambda length: (length != _WORD_NGRAM_LENGTH, -length)
    ):
        words = vocabulary.take(unmatched_ids)
        features = (
            _as_single_words(words)
            if length == _WORD_NGRAM_LENGTH
            else _extract_ngrams(words, length)
        )
        shape = len(unmatched_ids), len(model.languages)
        level_gains = model.tables[length].mean_gains(
            features.hashes(), counts_to_segment_ids(features.counts()), shape
        )
        gains[unmatched_ids] = level_gains
        is_known = level_gains.any(axis=1)
        is_whole_word[unmatched_ids[is_known]] = length == _WORD_NGRAM_LENGTH
        unmatched_ids = unmatched_ids[~is_known]
    return gains, is_whole_word


def _matches_pattern(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    labels = pa.array([*model.languages, UNDETERMINED])
    label_ids = np.full(len(texts), len(model.languages))
    score = np.zeros(len(texts))
    if model.languages:
        vocabulary, word_ids, offsets = _build_vocabulary(texts)
        gains, is_whole_word = _compute_word_gains(vocabulary, model)
        word_counts = np.maximum(np.diff(offsets), 1)
        gain_sums = np.column_stack(
            [sum_segments(column[word_ids], offsets) for column in gains.T.copy()]
        )
        # Words in a text are highly correlated, so logits grow with the square root of their count.
        logits = (gain_sums - gain_sums.max(axis=1, keepdims=True)) / np.sqrt(
            word_counts
        )[:, None]
        known_fraction = (
            sum_segments(gains.any(axis=1)[word_ids], offsets) / word_counts
        )
        top_lang_ids = gain_sums.argmax(axis=1)
        observed_gain = (
            sum_segments((gains.max(axis=1) * is_whole_word)[word_ids], offsets)
            + _PRIOR_GAIN
        )
        spaced_word_counts = sum_segments(
            ~_matches_pattern(vocabulary, _UNSPACED_SCRIPT_PATTERN)[word_ids], offsets
        )
        gain_ratio = np.minimum(
            observed_gain
            / (model.usual_gains[top_lang_ids] * spaced_word_counts + _PRIOR_GAIN),
            1,
        )
        has_letters = _matches_pattern(texts, r"\pL")
        label_ids = np.where(has_letters, top_lang_ids, label_ids)
        score = np.where(
            has_letters, gain_ratio * known_fraction / np.exp(logits).sum(axis=1), score
        )
    return pa.StructArray.from_arrays(
        [labels.take(label_ids), pa.array(score)], ["lang", "score"]
    )
