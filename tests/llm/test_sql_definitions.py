"""Tests that corpus queries match their reference SQL definitions, where one exists."""

import pytest

from pagelake.llm import queries
from pagelake.sql_definitions import load_sql_definition
from tests.llm.corpora import run_sql
from tests.support import assert_same_rows


@pytest.mark.parametrize("corpus", ["awkward_corpus", "typical_corpus"])
@pytest.mark.parametrize(
    "query",
    [
        queries.deduplicated_lines,
        queries.deduplicated_passages,
        queries.near_duplicate_groups,
    ],
)
def test_query_matches_sql_definition(spark, request, corpus, query):
    corpus_dir = request.getfixturevalue(corpus)
    expected = run_sql(corpus_dir, load_sql_definition(query.__name__))
    assert_same_rows(query(spark, corpus_dir).toArrow(), expected)
