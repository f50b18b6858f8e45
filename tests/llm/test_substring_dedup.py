"""Tests for substring deduplication, which removes every occurrence of a repeated passage."""

import random
from collections import Counter

import pytest

from pagelake.llm.substring_dedup import (
    drop_repeated_passages,
    remove_spans,
    find_repeated_spans,
)
from tests.llm.corpora import (
    TextGenerator,
    make_documents_df,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import to_multiset


def brute_force_dedup(texts: list[str | None], window: int) -> Counter:
    tokenized = [split_on_whitespace(text) for text in texts]
    doc_ngrams = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in tokenized
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    rows = Counter()
    for doc_id, (words, ngrams) in enumerate(zip(tokenized, doc_ngrams)):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        remaining = [word for index, word in enumerate(words) if index not in removed]
        rows[doc_id, len(words), len(removed), " ".join(remaining)] += 1
    return rows


@pytest.mark.parametrize("window, shortest", [(1, 1), (13, 2), (20, 5), (35, 8)])
def test_dedup_matches_brute_force_on_two_word_vocabulary(spark, window, shortest):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("ab", [6, 1], k=rng.randrange(120))) for _ in range(80)
    ]
    df = make_documents_df(spark, texts)
    result = remove_spans(df, find_repeated_spans(df, window, shortest))
    assert to_multiset(result) == brute_force_dedup(texts, window)


def test_finds_passages_near_window_length_in_long_texts(spark):
    generator = TextGenerator()
    passages = [generator.text(size) for size in (34, 35, 36, 70)]
    texts = [f"a{n} {passage} b{n}" for passage in passages for n in range(2)]
    texts += [f"{generator.text(150_000)} {passages[3]}", None, "", "  "]
    df = make_documents_df(spark, texts)
    assert to_multiset(remove_spans(df, find_repeated_spans(df))) == brute_force_dedup(
        texts, 35
    )


def test_windows_do_not_cross_document_boundaries(spark):
    words = TextGenerator().words(40)
    df = make_documents_df(
        spark, [" ".join(part) for part in (words[:20], words[20:], words)], 1
    )
    assert find_repeated_spans(df.orderBy("doc_id")).isEmpty()


def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark):
    duplicate_text = TextGenerator(1).text(50)
    unique_text = TextGenerator(2).text(50)
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (1, "short"),
        (2, unique_text),
        (None, unique_text),
        (None, None),
    ]
    df = with_conflicting_columns(make_documents_df(spark, rows))
    assert to_multiset(
        remove_spans(df, find_repeated_spans(df)), "doc_id", "n_removed"
    ) == Counter([(1, 50), (1, 50), (1, 1), (2, 0), (None, 0), (None, 0)])


def test_drop_repeated_passages_preserves_whitespace_and_other_columns(spark):
    passage = TextGenerator(1, "bb").text(40)
    long_text = TextGenerator(2).text(100_000)
    rewrapped = passage.replace(" ", "\n\t", 9)
    unchanged = [(5, None), (6, ""), (7, " as\n it was "), (None, passage)]
    rows = [
        (1, f"Tïtle\n\n{passage}\n\nThe  end\n"),
        (2, f"first {rewrapped}"),
        (3, passage),
    ]
    rows += [(3, passage), (4, f"{passage} {long_text} {passage}"), *unchanged]
    expected = [
        (1, "Tïtle\n\n\n\nThe  end\n"),
        (2, "first "),
        (4, f" {long_text} "),
        *unchanged,
    ]
    result = drop_repeated_passages(
        with_conflicting_columns(make_documents_df(spark, rows, 1))
    )
    assert to_multiset(result) == to_multiset(
        with_conflicting_columns(make_documents_df(spark, expected))
    )


def test_empty_input_returns_empty_result(spark):
    df = make_documents_df(spark, [])
    assert drop_repeated_passages(df).isEmpty()
    assert remove_spans(df, find_repeated_spans(df)).isEmpty()
