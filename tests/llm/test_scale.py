"""Tests that corpus queries have scalable plans and are deterministic under task retries."""

import re

import pytest

from pagelake.llm import frames, queries
from pagelake.llm.tables import read_table
from tests.builders import fail_first_task_attempt
from tests.support import to_multiset

QUERIES = [
    queries.benchmark_contamination,
    queries.deduplicated_lines,
    queries.deduplicated_passages,
    queries.document_fingerprints,
    queries.document_languages,
    queries.document_shards,
    queries.near_duplicate_groups,
    queries.packed_pieces,
    queries.page_texts,
    queries.quality_scores,
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_avoids_cross_joins_and_is_deterministic_under_retries(
    spark, data_root, monkeypatch, query
):
    corpus_dir = str(data_root / "sf0.001")
    intermediate_dfs = []
    original_materialize = frames.materialize
    with monkeypatch.context() as patch:
        patch.setattr(
            frames,
            "materialize",
            lambda df: intermediate_dfs.append(df) or original_materialize(df),
        )
        result_df = query(spark, corpus_dir)
    plans = "".join(
        df._jdf.queryExecution().toString() for df in [*intermediate_dfs, result_df]
    )
    assert not re.search("Cartesian|NestedLoop|strategy=broadcast", plans)
    if query is queries.deduplicated_lines:
        assert "rangepartitioning" in plans
    if query in (queries.deduplicated_lines, queries.document_fingerprints):
        assert not re.search("Python|Arrow|Pandas", plans)

    monkeypatch.setattr(
        queries, "read_table", lambda *args: fail_first_task_attempt(read_table(*args))
    )
    assert to_multiset(query(spark, corpus_dir)) == to_multiset(result_df)
