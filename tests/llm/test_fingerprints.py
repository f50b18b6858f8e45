"""Tests for context-independent closed syncmer anchors and anchor-overlap similarity."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pagelake.llm.fingerprints import (
    K,
    S,
    compare_versions,
    fingerprint_documents,
    match_anchor_positions,
)
from tests.llm.corpora import TextGenerator, make_documents_df, with_conflicting_columns
from tests.support import get_executed_plan


def collect_anchors(spark, texts):
    rows = (
        fingerprint_documents(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    return [[tuple(anchor) for anchor in row.anchors] for row in rows]


def compare_text_pairs(spark, pairs):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(n, *pair) for n, pair in enumerate(pairs)])
    )
    return compare_versions(
        docs_df.withColumnRenamed("lang", "other"), ["other"]
    ).orderBy("doc_id")


def test_anchors_are_kmers_with_minimal_smer_at_either_end(spark):
    words = TextGenerator().words(2000)
    smers_df = spark.createDataFrame(
        list(zip(*[words[offset:] for offset in range(S)]))
    )
    smer_hashes = [
        value
        for (value,) in smers_df.select(
            F.hash(*map(F.hash, smers_df.columns))
        ).collect()
    ]
    windows = [
        smer_hashes[start : start + K - S + 1] for start in range(len(words) - K + 1)
    ]
    expected = [
        start
        for start, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]
    assert [
        position for position, _ in collect_anchors(spark, [" ".join(words)])[0]
    ] == expected
    assert max(b - a for a, b in zip(expected, expected[1:])) <= K - S


def test_anchors_are_context_independent_and_locate_embedded_passage(spark):
    generator = TextGenerator()
    passage = generator.text(80)
    document = f"{generator.text(1_000_000)}\n{passage}\t{generator.text(9)}"
    [passage_anchors] = collect_anchors(spark, [passage])
    positions_col = match_anchor_positions(F.col("anchors"), F.col("other.anchors"))
    [matches] = (
        compare_text_pairs(spark, [(passage, document)]).select(positions_col).first()
    )
    assert [tuple(match) for match in matches] == [
        (pos, pos + 1_000_000) for pos, _ in passage_anchors
    ]


def test_similarity_tracks_text_overlap(spark):
    generator = TextGenerator()
    head, tail, other = (generator.text(1000) for _ in range(3))
    cjk_text = "".join(
        chr(0x4E00 + generator.random.randrange(999)) for _ in range(3000)
    )
    text = f"{head} {tail}"
    pairs = [
        (text, text),
        (text, f"{head} {other}"),
        (text, other),
        (cjk_text, cjk_text[:1500]),
    ]
    result_df = compare_text_pairs(spark, pairs)
    rows = result_df.collect()
    assert [row.other.likeness for row in rows] == pytest.approx(
        [1, 1 / 3, 0, 1 / 2], abs=0.04
    )
    assert [row.fingerprint == row.other.fingerprint for row in rows] == [
        True,
        False,
        False,
        False,
    ]
    assert "Python" not in get_executed_plan(result_df)


def test_null_empty_and_short_texts_have_binary_similarity(spark):
    result_df = compare_text_pairs(
        spark, [(None, ""), (" ", None), ("a b", "a b"), ("a b", "a c"), ("", "a")]
    )
    assert [row.other.likeness for row in result_df.collect()] == [1, 1, 1, 0, 0]


def test_handles_duplicates_null_ids_and_empty_input(spark):
    rows = fingerprint_documents(
        make_documents_df(spark, [(1, "a"), (1, "a"), (None, "a")])
    ).collect()
    assert Counter(row.doc_id for row in rows) == {1: 2, None: 1}
    assert rows[0].anchors == rows[1].anchors == rows[2].anchors
    assert collect_anchors(spark, []) == []
