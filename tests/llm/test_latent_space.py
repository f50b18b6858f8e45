"""Tests that the distributed randomised SVD matches a dense SVD."""

import numpy as np
import pytest

from pagelake.llm.latent_space import CHUNK_SIZE, split_passages, fit_latent_space

NUM_TERMS = 60


def dense_tf_idf(texts: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    rows = [
        np.bincount(text[start : start + 2 * CHUNK_SIZE], minlength=NUM_TERMS + 2) * idf
        for text in filter(len, texts)
        for start in range(0, max(len(text) - CHUNK_SIZE, 1), CHUNK_SIZE)
    ]
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True))[:, 1:-1] / np.sqrt(
        len(rows)
    )


def test_latent_space_spans_top_singular_vectors_of_all_passages(spark):
    rng = np.random.default_rng(0)
    topics = [[0, *range(start, start + 15)] for start in range(1, NUM_TERMS, 15)]
    texts = [
        rng.choice(topic, rng.integers(90)).astype(np.uint16) for topic in topics * 75
    ]
    corpus_df = spark.createDataFrame(
        [(text.tobytes(),) for text in texts], "terms BINARY"
    )
    query = np.arange(1, 16, dtype=np.uint16)
    space = fit_latent_space(
        corpus_df,
        split_passages(query, np.array([0, 15]), NUM_TERMS),
        NUM_TERMS,
        4,
        3,
        0,
    )

    matrix = np.vstack(
        [dense_tf_idf(texts, space.idf), dense_tf_idf([query], space.idf)]
    )
    basis = space.embedding[1:-1] / space.idf[1:-1, None]
    principal_cosines = np.linalg.svd(
        np.linalg.svd(matrix)[2][:4] @ basis, compute_uv=False
    )
    assert principal_cosines == pytest.approx(1, abs=1e-3)
