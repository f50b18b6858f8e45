"""Tests that the distributed algorithms match simple single-machine reference implementations."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagelake.operators.chains import compute_ancestor_depths
from pagelake.operators.components import connected_components
from pagelake.operators.latest import get_latest_per_key
from pagelake.operators.page_rank import page_rank
from pagelake.operators.similarity import find_one_edit_pairs
from pagelake.operators.skew import with_preceding_aggregates
from pagelake.schemas import INT, LONG, TEXT, columns
from pagelake.session import create_literal_df
from tests.support import to_multiset

SMALL_NULLABLE_INTS = st.none() | st.integers(0, 3)


@given(
    st.lists(
        st.tuples(SMALL_NULLABLE_INTS, SMALL_NULLABLE_INTS, SMALL_NULLABLE_INTS),
        min_size=20,
    ),
    st.integers(1, 5),
)
def test_latest_per_key_is_independent_of_partitioning(spark, rows, num_partitions):
    def sort_key(row):
        return [-1 if value is None else value for value in row]

    df = create_literal_df(spark, rows, columns(key=INT, a=INT, b=INT)).repartition(
        num_partitions
    )
    expected = {row[0]: row for row in sorted(rows, key=sort_key)}
    assert to_multiset(get_latest_per_key(df, ["key"], ["a", "b"])) == dict.fromkeys(
        expected.values(), 1
    )


def test_preceding_aggregates_accumulate_across_block_boundaries(spark):
    rng = random.Random(1)
    positions = [-(2**31), -65537, -1, 0, 1, 1023, 1024, 1025]
    positions += [65535, 65536, 65537, 10**6, 2**31 - 1]
    key_positions = [
        (key, pos) for key in ("a", None) for pos in rng.sample(positions, 11)
    ]
    rows = [(*key_position, rng.randrange(99)) for key_position in key_positions]
    amount = F.col("amount")
    result_df = with_preceding_aggregates(
        create_literal_df(spark, rows, columns(key=TEXT, at=INT, amount=INT)),
        ["key"],
        F.col("at"),
        total=(F.sum, amount),
        most=(F.max, amount),
    )

    def expected_row(key, pos, amount):
        preceding = [row[2] for row in rows if row[0] == key and row[1] < pos]
        return (
            key,
            pos,
            amount,
            sum(preceding) if preceding else None,
            max(preceding, default=None),
        )

    assert to_multiset(result_df) == {expected_row(*row): 1 for row in rows}


@pytest.mark.parametrize("edges_per_chunk", [1, 10**6])
def test_connected_components_handles_long_chain_star_and_isolated_nodes(
    spark, edges_per_chunk
):
    nodes = [f"n{number}" for number in range(120)]
    random.Random(2).shuffle(nodes)
    chain = nodes[:80]
    star = nodes[80:117]
    isolated = nodes[117:]
    edges = [*zip(chain, chain[1:]), *product(star, star[:1]), *zip(isolated, isolated)]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)

    result_df = connected_components(
        create_literal_df(session, edges * 2, columns(a=TEXT, b=TEXT)), edges_per_chunk
    )

    components = [chain, star, *[[node] for node in isolated]]
    assert to_multiset(result_df) == {
        (node, min(members), len(members)): 1
        for members in components
        for node in members
    }


def test_ancestor_traversal_stops_at_roots_missing_parents_and_cycles(spark):
    graphs = {
        "long": ({n: n - 1 if n else None for n in range(21)} | {21: 5, 22: 21}, 20),
        "loop": ({100: 101, 101: 102, 102: 103, 103: 101, 104: 100}, 100),
        "stranger": ({200: 201, 201: 3, 202: None, 203: 202, 204: 999}, 200),
        "itself": ({300: 300}, 300),
    }
    nodes = [
        (name, *edge)
        for name, (parents, _) in graphs.items()
        for edge in parents.items()
    ]
    heads = [(name, head) for name, (_, head) in graphs.items()]
    result_df = compute_ancestor_depths(
        create_literal_df(spark, nodes, columns(family=TEXT, node=LONG, parent=LONG)),
        create_literal_df(spark, heads, columns(family=TEXT, head=LONG)),
    )
    paths = [range(20, -1, -1), [100, 101, 102, 103], [200, 201], [300]]
    assert to_multiset(result_df) == {
        (node, depth): 1 for path in paths for depth, node in enumerate(path)
    }


def test_one_edit_pairs_are_each_found_exactly_once(spark):
    texts = [
        "".join(chars) for size in range(5) for chars in product("ab😀", repeat=size)
    ]

    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    result_df = find_one_edit_pairs(
        create_literal_df(spark, zip(texts), columns(text=TEXT)), "text"
    )
    expected = {
        pair: 1 for pair in combinations(sorted(texts), 2) if is_one_edit_apart(*pair)
    }
    assert to_multiset(result_df, "a.text", "b.text") == expected


def test_very_long_strings_are_compared_in_linear_time(spark):
    text = "".join(random.Random(4).choices("aé😀", k=200_000))
    texts = [text, text[:70_000] + text[70_001:], f"{text}x", f"x{text[1:-1]}x"]
    indexed_df = create_literal_df(spark, enumerate(texts), columns(n=INT, text=TEXT))
    pairs = to_multiset(find_one_edit_pairs(indexed_df, "text"), "a.n", "b.n")
    assert sorted(map(sorted, pairs.elements())) == [[0, 1], [0, 2]]


def test_page_rank_matches_power_iteration(spark):
    rng, size = random.Random(3), 30
    cliques = [rng.sample(range(20), rng.choice([2, 2, 3, 5])) for _ in range(12)]
    cliques += [cliques[0], [0, *range(20, 27)], *[[node] for node in range(size)]]
    adjacency = np.zeros((size, size))
    for clique in cliques:
        adjacency[np.ix_(clique, clique)] = 1
    np.fill_diagonal(adjacency, 0)
    degrees = adjacency.sum(axis=0)
    scores = np.full(size, 1 / size)
    for _ in range(12):
        contribs = (
            adjacency @ (scores / np.maximum(degrees, 1))
            + scores[degrees == 0].sum() / size
        )
        scores = 0.15 / size + 0.85 * contribs

    result_df = page_rank(
        spark.createDataFrame(zip(cliques), "team array<int>"), 12, 0.85
    )

    rows = result_df.orderBy("node").collect()
    assert [row.degree for row in rows] == list(degrees)
    assert [row.score for row in rows] == pytest.approx(scores, rel=1e-12)


def test_page_rank_avoids_pairwise_expansion_of_large_clique(spark):
    size = 100_000
    cliques_df = spark.range(1).select(F.sequence(F.lit(1), F.lit(size)).alias("team"))
    stats = (
        page_rank(cliques_df, 2, 0.85)
        .agg(F.count("*"), F.min("degree"), F.sum("score"))
        .first()
    )
    assert stats == (size, size - 1, pytest.approx(1))


def test_page_rank_avoids_pairwise_expansion_of_overlapping_cliques(spark):
    size = 20_000
    members = list(range(1, size + 1))
    cliques = [members, members[1:], *[[node, -node] for node in members]]
    result_df = page_rank(
        spark.createDataFrame(zip(cliques), "team array<int>"), 1, 0.85
    )
    scores = to_multiset(
        result_df.select("degree", F.round(F.col("score") * 2 * size, 7))
    )
    leaf_score = round(0.15 + 0.85 / size, 7)
    assert scores == {(size, round(2 - leaf_score, 7)): size, (1, leaf_score): size}
