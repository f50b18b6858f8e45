"""Tests that the pipeline applies every stage and packs clean documents into training sequences."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pagelake.llm.tokens import get_default_tokenizer_file
from tests.llm.corpora import TextGenerator, make_documents_df, with_conflicting_columns
from tests.support import to_multiset

BENCHMARK_ITEM = TextGenerator(99).text(30)


@pytest.fixture
def corpus(spark, tmp_path) -> str:
    benchmark_df = spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id LONG, text STRING"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_only_clean_text_is_packed(spark, corpus):
    generator = TextGenerator()
    clean_texts = {doc_id: generator.text(150) for doc_id in range(20)}
    footer = generator.text(20)
    raw_texts = {doc_id: f"{text}\n{footer}" for doc_id, text in clean_texts.items()}
    raw_texts |= {
        -1: footer,
        20: "12345",
        21: None,
        22: clean_texts[3],
        23: generator.edited(clean_texts[4], 1),
    }
    raw_texts[24] = f"{generator.text(70)} {BENCHMARK_ITEM} {generator.text(70)}"
    docs_df = make_documents_df(
        spark, [(doc_id, text, "aa") for doc_id, text in raw_texts.items()]
    )
    docs_df.write.parquet(f"{corpus}/documents.parquet")

    decode = Tokenizer.from_file(get_default_tokenizer_file()).decode
    pieces = corpus_pipeline.run_pipeline(spark, corpus).collect()
    packed_texts = {
        row.doc_id: decode(np.frombuffer(row.ids, "<u4")[:-1].tolist())
        for row in pieces
    }
    assert packed_texts == clean_texts | {19: raw_texts[19]}


@pytest.mark.parametrize("name, stage", corpus_pipeline.PIPELINE_STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus, name, stage):
    text = TextGenerator(1).text(50)
    long_text = TextGenerator(2).text(100_000)
    rows = [
        (1, text, "aa"),
        (1, text, "aa"),
        (None, text),
        (3, None),
        (4, ""),
        (5, long_text),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    result_df = stage(spark, docs_df, corpus)
    if name == "pack":
        result_df = result_df.where("piece = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
    expected_dropped = {"language_id": {(3,): 1, (4,): 1}, "near_dedup": {(1,): 1}}.get(
        name, {}
    )
    assert (
        to_multiset(docs_df, "doc_id") - to_multiset(result_df, "doc_id")
        == expected_dropped
    )
    assert stage(spark, docs_df.limit(0), corpus).isEmpty()


def test_language_id_on_unlabelled_corpus_drops_only_texts_without_letters(
    spark, corpus
):
    filtered_df = corpus_pipeline.language_id(
        spark, make_documents_df(spark, ["a word", "123", None]), corpus
    )
    assert to_multiset(filtered_df, "text") == {("a word",): 1}
