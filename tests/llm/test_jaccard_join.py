"""Tests that the Jaccard similarity join finds the same connected components as brute force."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from pagelake.llm import jaccard_join
from pagelake.llm.count_tree import (
    BoundingBoxes,
    build_count_vectors,
    find_candidate_pairs,
)
from pagelake.llm.frames import store
from pagelake.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_components,
)
from tests.llm.corpora import (
    TextGenerator,
    make_documents_df,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import to_multiset


def build_shingle_sets(texts: list[str], shingle_size: int = 5) -> list[set]:
    tokenized = [split_on_whitespace(text) for text in texts]
    return [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size + 1, bool(w)))
        }
        for w in tokenized
    ]


def brute_force_clusters(
    texts: list[str], shingle_size: int = 5, threshold_pct: int = 80
) -> Counter:
    shingle_sets = build_shingle_sets(texts, shingle_size)
    labels = list(range(len(shingle_sets)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= threshold_pct * (len(a) + len(b) - len(a & b)):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return Counter(zip(range(len(shingle_sets)), map(len, shingle_sets), labels))


@pytest.mark.parametrize(
    "size, percent, cell_size", [(5, 80, 256), (5, 80, 7), (1, 55, 16)]
)
def test_clusters_and_chains_near_threshold_match_brute_force(
    spark, size, percent, cell_size
):
    generator, texts = TextGenerator(cell_size), []
    for num_words in (12, 40, 100, 200):
        original = generator.text(num_words)
        texts += [
            generator.edited(original, generator.random.randint(1, 6))
            for _ in range(90)
        ]
    for _ in range(60):
        texts.append(generator.edited(texts[-1], 3))
    generator.random.shuffle(texts)
    result_df = find_similarity_components(
        make_documents_df(spark, texts), size, percent, cell_size
    )
    assert to_multiset(result_df) == brute_force_clusters(texts, size, percent)


@pytest.mark.parametrize("cell_size", [256, 7])
def test_returns_each_similar_pair_of_distinct_sets_once(spark, cell_size):
    generator = TextGenerator(cell_size)
    texts = [None, ""]
    for num_words in (40, 100, 200):
        original = generator.text(num_words)
        texts += [
            generator.edited(original, generator.random.randint(0, 4))
            for _ in range(60)
        ]
    shingle_sets = build_shingle_sets(texts)
    representatives = {
        doc_id: shingle_sets.index(shingles)
        for doc_id, shingles in enumerate(shingle_sets)
        if shingles
    }
    expected_pairs = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(set(representatives.values())), 2)
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    rows = [*enumerate(texts), *enumerate(texts[:99]), (None, texts[-1])]
    result = find_similar_pairs(
        with_conflicting_columns(make_documents_df(spark, rows)), cell_size=cell_size
    )
    assert len(expected_pairs) > 300
    assert to_multiset(result.pairs) == Counter(expected_pairs)
    assert to_multiset(result.membership) == Counter(representatives.items())


def test_duplicate_id_is_matched_only_on_its_largest_text(spark):
    words = [f"w{i}" for i in range(3000)]
    base_text = " ".join(words[:2600])
    below_threshold_text = " ".join(words[300:])
    docs_df = make_documents_df(
        spark, [(1, base_text), (2, base_text), (2, below_threshold_text)]
    )
    assert to_multiset(
        find_similarity_components(docs_df), "doc_id", "component_id"
    ) == {(1, 1): 1, (2, 2): 2}


def test_threshold_is_inclusive_and_long_texts_match(spark):
    words = [f"w{i}" for i in range(120_000)]
    texts = [
        words[:104],
        words[:84],
        words[200:304],
        words[200:283],
        words,
        words[15_000:],
    ]
    result_df = find_similarity_components(
        make_documents_df(spark, [" ".join(text) for text in texts])
    )
    assert [row.component_id for row in result_df.orderBy("doc_id").collect()] == [
        0,
        0,
        2,
        3,
        4,
        4,
    ]


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    pair_counts = []
    original_verify = jaccard_join._verify

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    generator = TextGenerator()
    original = generator.text(200)
    texts = [generator.edited(original, 2) for _ in range(3000)] + [original] * 1000
    assert to_multiset(
        find_similarity_components(make_documents_df(spark, texts)), "component_id"
    ) == {(0,): 4000}
    assert sum(pair_counts) < 10 * len(texts)


def test_count_tree_candidates_match_brute_force_overlap_bound():
    rng = np.random.default_rng(0)
    sizes = rng.integers(200, 300, 90)
    vectors = build_count_vectors(rng.integers(0, 2**63, sizes.sum(), np.uint64), sizes)
    labels = np.arange(90)[:, None] // 2
    boxes = BoundingBoxes(vectors, sizes, sizes, labels, labels)
    tree_ids = np.repeat([0, 1, 2], [1, 80, 9])
    batches = find_candidate_pairs(boxes, np.bincount(tree_ids), boxes, tree_ids, 32)
    overlap = np.minimum(vectors[:, None], vectors).sum(axis=2, dtype=int)
    expected_mask = 100 * overlap >= 32 * (sizes[:, None] + sizes - overlap)
    expected_mask &= (tree_ids[:, None] == tree_ids) & (labels != labels.T)
    assert 0.05 < expected_mask.mean() < 0.6
    assert {pair for batch in batches for pair in zip(*batch)} == set(
        zip(*np.nonzero(expected_mask))
    )


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    text = TextGenerator().text(100)
    rows = [
        (5, text),
        (5, text),
        (9, f"{text} more"),
        (None, text),
        (1, None),
        (2, ""),
        (3, " "),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, (9, "another text")])
    )
    assert to_multiset(
        find_similarity_components(docs_df), "doc_id", "component_id"
    ) == Counter([(5, 5), (5, 5), (9, 5), (9, 5), (None, None), (1, 1), (2, 2), (3, 3)])
    expected_df = with_conflicting_columns(
        make_documents_df(spark, [rows[0], *rows[3:]])
    )
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(expected_df)


def test_deduplication_avoids_sort_when_ids_are_unique(spark):
    deduplicated_df = drop_near_duplicates(
        store(make_documents_df(spark, ["a b", "a b", "c"]))
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2]
    plan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert "ShuffledHashJoin" in plan
    assert "Sort" not in plan


def test_empty_input_returns_empty_output(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
    assert all(df.isEmpty() for df in find_similar_pairs(make_documents_df(spark, [])))
