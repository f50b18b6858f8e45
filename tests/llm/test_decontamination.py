"""Tests for detecting verbatim and paraphrased benchmark leaks while keeping clean documents."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagelake.llm.decontamination import (
    RetrievalConfig,
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from pagelake.llm.leak_checks import (
    LeakRule,
    TermSequences,
    compute_lcs_length,
    verify_leaks,
)
from pagelake.llm.queries import benchmark_contamination
from pagelake.llm.words import counts_to_offsets
from tests.llm.corpora import (
    TextGenerator,
    make_documents_df,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset


def make_benchmark_df(spark, rows):
    items = [(*row, None)[:3] for row in rows]
    return spark.createDataFrame(items, "item_id LONG, text STRING, answer STRING")


def test_contamination_report_matches_brute_force_search(spark, typical_corpus):
    def normalize_text(row):
        return " ".join(re.findall(r"[^\W_]+", row["text"].lower()))

    items = list(map(normalize_text, read_rows(typical_corpus, "benchmark")))
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_rows(typical_corpus, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    report_df = benchmark_contamination(spark, typical_corpus)
    assert any(expected.values())
    assert to_multiset(report_df, "doc_id", "contaminated") == Counter(expected.items())


@pytest.mark.parametrize(
    "count, search",
    [(1000, RetrievalConfig()), (100, RetrievalConfig(block_bytes=10_000))],
)
def test_detects_verbatim_and_paraphrased_items_without_false_positives(
    spark, count, search
):
    generator = TextGenerator()
    items = [generator.text(generator.random.randint(15, 70)) for _ in range(count)]
    paraphrases = [generator.edited(item, len(item.split()) // 4) for item in items]
    injected_passages = [*map(str.upper, items), *paraphrases, *[""] * count]
    texts = [
        f"{generator.text(generator.random.randrange(99))} {p} {generator.text(50)}"
        for p in injected_passages
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, enumerate(items)),
        search=search,
    )
    detected = set(to_multiset(leaks_df, "doc_id", "item_id"))
    verbatim, paraphrased = (
        {(offset + n, n) for n in range(count)} for offset in (0, count)
    )
    assert verbatim <= detected <= verbatim | paraphrased
    assert len(detected & paraphrased) >= 0.95 * count


def test_partial_match_requires_answer_or_contiguous_overlap(spark):
    words = [f"term{i}" for i in range(30)]
    partial_item = " ".join(words[:8] + words[12:20])
    texts = [
        f"{partial_item} so forty-two",
        f"{partial_item} so two forty",
        " ".join(words[:16]),
        "forty two",
    ]
    benchmark_df = make_benchmark_df(spark, [(7, " ".join(words), "Forty two")])
    leaks_df = find_leaks(make_documents_df(spark, texts), benchmark_df, "answer")
    assert to_multiset(leaks_df, "doc_id", "has_answer") == Counter(
        [(0, True), (2, False)]
    )


def test_ignores_coincidental_overlap_of_common_terms():
    item = [1, 2, 1, 7, 3, 2, 8, 1, 3, 9, 2, 1, 3]
    idf = np.array([1.0] * 7 + [9.0] * 3)
    texts = [[1, 2, 3] * 9, item[2:]]
    sequences = [
        TermSequences(np.concatenate(parts), counts_to_offsets(list(map(len, parts))))
        for parts in ([item] * 2, [item[-3:]] * 2, texts)
    ]
    assert list(verify_leaks(*sequences, idf, LeakRule())) == [(1, 11 / 13, True)]


def test_detects_full_copy_and_excerpt_of_long_item(spark):
    generator = TextGenerator()
    item = generator.text(50_000)
    texts = [
        item,
        f"{generator.text(99)} {item[100_000:100_400]}",
        generator.text(2000),
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, texts), make_benchmark_df(spark, [(1, item)])
    )
    assert to_multiset(leaks_df, "doc_id") == Counter([(0,), (1,)])


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    generator = TextGenerator()
    item = generator.text(30)
    clean_rows = [
        (1, generator.text(80)),
        (None, "fine"),
        (3, None),
        (4, ""),
        (5, "too short"),
    ]
    contaminated_rows = [
        (1, item),
        (2, item),
        (2, item),
        (None, item),
        (6, f"{generator.text(300_000)} {item}"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, clean_rows + contaminated_rows)
    )
    items = [
        (None, item),
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "?"),
        (5, "too short"),
    ]
    leaks_df = find_leaks(
        docs_df, with_conflicting_columns(make_benchmark_df(spark, items))
    )
    expected_df = with_conflicting_columns(make_documents_df(spark, clean_rows))
    assert to_multiset(drop_contaminated(docs_df, leaks_df)) == to_multiset(expected_df)
    report_df = build_contamination_report(docs_df, leaks_df)
    assert to_multiset(report_df, "n_items", "overlap") == {(0, None): 5, (2, 1.0): 5}


@pytest.mark.parametrize(
    "texts, items", [([], [(1, "some item")]), (["some text"], [])]
)
def test_empty_corpus_or_benchmark_has_no_leaks(spark, texts, items):
    docs_df = make_documents_df(spark, texts)
    assert drop_contaminated(
        docs_df, find_leaks(docs_df, make_benchmark_df(spark, items))
    ).count() == len(texts)


@settings(max_examples=200)
@given(
    st.lists(st.integers(0, 3), max_size=70), st.lists(st.integers(0, 4), max_size=70)
)
def test_bit_parallel_lcs_matches_dynamic_programming(item, passage):
    lengths = [0] * (len(passage) + 1)
    for item_term in item:
        prev_lengths = lengths.copy()
        for j, passage_term in enumerate(passage):
            lengths[j + 1] = (
                prev_lengths[j] + 1
                if item_term == passage_term
                else max(prev_lengths[j + 1], lengths[j])
            )
    assert compute_lcs_length(item, passage) == lengths[-1]
