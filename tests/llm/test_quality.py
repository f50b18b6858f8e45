"""Tests for the quality classifier's accuracy and score calibration."""

import numpy as np
import pytest

from pagelake.llm.quality import (
    STATISTICS,
    compute_document_statistics,
    fit_isotonic_regression,
    score_quality,
)
from pagelake.llm.queries import quality_scores
from pagelake.llm.tables import read_table
from tests.llm.corpora import TextGenerator, make_documents_df, with_conflicting_columns
from tests.support import to_multiset


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id LONG, quality INT")


def test_held_out_recall_is_high_for_both_classes(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    scored_df = quality_scores(spark, corpus_dir).join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    confusion_matrix = to_multiset(scored_df.where("held_out"), "quality", "predicted")
    for label in (0, 1):
        assert confusion_matrix[label, label] > 0.95 * (
            confusion_matrix[label, 0] + confusion_matrix[label, 1]
        )


def test_scores_are_calibrated_for_nonlinear_target(spark):
    generator = TextGenerator()
    lengths = [(4, 40, 400)[i % 3] for i in range(3000)]
    probability_by_length = {4: 0.1, 40: 0.8, 400: 0.3}
    labels = [
        int(generator.random.random() < probability_by_length[length])
        for length in lengths
    ]
    docs_df = make_documents_df(spark, [generator.text(length) for length in lengths])
    scores = dict(
        score_quality(docs_df, make_labels_df(spark, enumerate(labels))).collect()
    )
    for offset, probability in enumerate(probability_by_length.values()):
        mean_score = np.mean([scores[doc_id] for doc_id in range(offset, 3000, 3)])
        assert mean_score == pytest.approx(probability, abs=0.07)


def test_document_statistics_match_hand_computed_values(spark):
    stats_df = compute_document_statistics(
        make_documents_df(spark, ["Go go go go\n#42 far.", None], 1)
    )
    text_stats, null_stats = (
        row.statistics for row in stats_df.orderBy("doc_id").collect()
    )
    log_features = list(np.log1p([6, 15 / 6, 3]))
    ratio_features = [
        11 / 15,
        1 / 15,
        2 / 15,
        1 / 15,
        1 / 15,
        5 / 6,
        0,
        1 / 6,
        3 / 6,
        4 / 6,
        3 / 4,
    ]
    assert text_stats == pytest.approx(log_features + ratio_features)
    assert null_stats == [0] * len(STATISTICS)


def test_isotonic_regression_pools_adjacent_violators():
    fitted = fit_isotonic_regression(
        np.array([0.0, 3, 0, 1, 2]), np.array([1.0, 3, 1, 2, 2])
    )
    assert fitted == pytest.approx([0, 2 / 3, 2 / 3, 2 / 3, 1])


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    generator = TextGenerator()
    texts = [generator.text(60) if i % 2 else "$$$ " * 60 for i in range(80)]
    edge_case_rows = [
        (1, texts[1]),
        (None, texts[1]),
        (90, None),
        (91, ""),
        (92, generator.text(300_000)),
    ]
    labels = [(n, n % 2) for n in range(80)] + [
        (1, 1),
        (None, 0),
        (90, None),
        (91, 7),
        (999, 0),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), *edge_case_rows])
    )
    result = score_quality(
        docs_df, with_conflicting_columns(make_labels_df(spark, labels))
    ).collect()
    scores = dict(result)
    assert len(result) == 85
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == scores[1] > 0.9 > 0.1 > scores[0]
    assert scores[90] == scores[91]


@pytest.mark.parametrize("texts", [[], ["a text", None]])
def test_scores_default_to_one_half_without_labels(spark, texts):
    result_df = score_quality(
        make_documents_df(spark, texts), make_labels_df(spark, [])
    )
    assert [row.score for row in result_df.collect()] == [0.5] * len(texts)
