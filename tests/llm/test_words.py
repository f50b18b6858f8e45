"""Tests that vectorized tokenization and hashing match word-by-word results."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pagelake.llm.frames import sum_over_partitions
from pagelake.llm.words import (
    TokenizedTexts,
    split_terms,
    split_words,
    iter_text_slices,
    rolling_hashes,
)
from tests.llm.corpora import split_on_whitespace

TEXTS = st.lists(st.text("abÉ \t\n\x0b\x1c\xa0\x00😀", max_size=60), max_size=8)


def decode_words(tokenized: TokenizedTexts) -> list[list[str]]:
    words = [
        tokenized.data[start:end].tobytes().decode()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    return [
        words[start:end] for start, end in zip(tokenized.offsets, tokenized.offsets[1:])
    ]


@settings(max_examples=200)
@given(TEXTS)
def test_tokens_and_hashes_are_independent_of_surrounding_text(texts):
    tokenized = split_words(pa.array(["skipped", *texts], pa.string()).slice(1))
    assert decode_words(tokenized) == [split_on_whitespace(text) for text in texts]
    words = [word for text in texts for word in split_on_whitespace(text)]
    assert tokenized.hashes().tolist() == [
        split_words(pa.array([w])).hashes()[0] for w in words
    ]
    assert len(set(tokenized.hashes())) == len(set(words))


def test_word_hash_depends_on_every_byte():
    words = [
        "a" * index + "b" + "a" * (size - index)
        for size in range(70)
        for index in range(size)
    ]
    assert len(set(split_words(pa.array(words)).hashes())) == len(words)


@settings(max_examples=200)
@given(st.lists(st.sampled_from("ab"), max_size=50), st.integers(1, 40))
def test_rolling_hashes_match_iff_windows_are_equal(words, length):
    hashes = rolling_hashes(split_words(pa.array([" ".join(words)])).hashes(), length)
    windows = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_split_terms_lowercases_and_strips_unicode_punctuation():
    texts = pa.array(["«Élan»—VITAL, 42x", "", "…"])
    assert decode_words(split_terms(texts)) == [["élan", "vital", "42x"], [], []]
    assert decode_words(split_terms(texts, digits=False))[0] == ["élan", "vital", "x"]


def test_text_slices_preserve_row_boundaries_and_order():
    texts = ["", "x" * 25, "a", "", "b" * 9, "c"]
    slices = list(iter_text_slices([pa.record_batch({"text": texts})], 10))
    assert len(slices) > 2
    assert pa.Table.from_batches(slices)["text"].to_pylist() == texts


def test_arrays_are_summed_over_all_partitions(spark):
    def compute_histogram(batches):
        return sum(
            (np.bincount(b["id"], minlength=9000) for b in batches), np.zeros(9000)
        )

    df = spark.range(0, 27_000, numPartitions=5).selectExpr("id % 9000 AS id")
    assert (sum_over_partitions(df, compute_histogram, (90, 100)) == 3).all()
