"""Tests for line deduplication, which keeps a repeated line in only one document."""

from collections import Counter

from pagelake.llm.line_dedup import (
    apply_bitmaps,
    drop_repeated_lines,
    build_keep_bitmaps,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan

NOTICE = "This made-up notice has forty characters"


def test_line_shared_by_five_documents_is_kept_only_in_max_doc_id(spark):
    variants = [NOTICE, NOTICE.upper(), f" \t{NOTICE}\r", NOTICE, f"{NOTICE}\n{NOTICE}"]
    docs_df = make_documents_df(spark, [f"before\n{line}\nafter" for line in variants])
    expected = [(doc_id, "before\nafter") for doc_id in range(4)]
    expected.append((4, f"before\n{NOTICE}\n{NOTICE}\nafter"))
    assert to_multiset(drop_repeated_lines(docs_df), "doc_id", "text") == Counter(
        expected
    )


def test_keeps_short_lines_rare_lines_and_non_ascii_case_variants(spark):
    texts = [f"{NOTICE[1:]}\n{'é' * 39}"] * 6 + [f"{NOTICE}\n{NOTICE}"] * 4
    texts += [f"É{NOTICE}"] * 3 + [f"é{NOTICE}"] * 3
    assert build_keep_bitmaps(make_documents_df(spark, texts)).isEmpty()


def test_stores_only_bitmap_words_with_dropped_lines(spark):
    long_text = "\n".join(
        NOTICE if line_index in (0, 63, 6400) else "x" for line_index in range(100_000)
    )
    docs_df = make_documents_df(spark, [long_text, *[NOTICE] * 4])
    bitmaps_df = build_keep_bitmaps(docs_df)
    assert bitmaps_df.where("doc_id = 0").first().keep == {0: 2**63 - 2, 100: -2}
    result_df = apply_bitmaps(docs_df, bitmaps_df).where("doc_id = 0")
    assert to_multiset(result_df, "n_lines", "n_dropped") == {(100_000, 3): 1}
    assert "Python" not in get_executed_plan(result_df)


def test_line_shared_by_all_documents_is_deduplicated_globally(spark):
    docs_df = make_documents_df(spark, [f"{i}\n{NOTICE}" for i in range(2000)])
    assert {row.doc_id for row in build_keep_bitmaps(docs_df).collect()} == set(
        range(1999)
    )


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    text = f"own\n{NOTICE}"
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (3, text),
        (4, text),
        (None, text),
        (7, None),
        (8, ""),
    ]
    below_threshold_df = with_conflicting_columns(make_documents_df(spark, rows))
    assert to_multiset(drop_repeated_lines(below_threshold_df)) == to_multiset(
        below_threshold_df
    )

    result_df = drop_repeated_lines(
        with_conflicting_columns(make_documents_df(spark, [*rows, (0, NOTICE)]))
    )
    assert result_df.dtypes == below_threshold_df.dtypes
    assert {tuple(row)[5:] for row in result_df.collect()} == {
        tuple(CONFLICTING_COLUMNS)
    }
    deduplicated_rows = [(1, "own"), (1, "own"), (2, "own"), (3, "own")]
    assert to_multiset(result_df, "doc_id", "text") == Counter(
        deduplicated_rows + rows[4:]
    )


def test_empty_input_returns_empty_output(spark):
    assert drop_repeated_lines(make_documents_df(spark, [])).isEmpty()
