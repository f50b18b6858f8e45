"""Queries that run each corpus operator on a full table, given a session and corpus directory.

Where an operator returns texts or token ids, its query reports their digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.llm.decontamination import build_contamination_report, find_leaks
from pagelake.llm.fingerprints import serialize_anchors, fingerprint_documents
from pagelake.llm.frames import select_id_and_text
from pagelake.llm.html_extraction import extract_main_text, fit_weights
from pagelake.llm.jaccard_join import find_similarity_components
from pagelake.llm.language import fit_language_model, identify_languages
from pagelake.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from pagelake.llm.packing import pack_pieces
from pagelake.llm.quality import score_quality
from pagelake.llm.sharding import assign_shards
from pagelake.llm.substring_dedup import remove_spans, find_repeated_spans
from pagelake.llm.tables import held_out, read_table
from pagelake.llm.tokens import get_default_tokenizer_file, tokenize_into_pieces

QUALITY_THRESHOLD = 0.7
NUM_SHARDS = 24


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, training on the labels outside the held-out split."""
    train_labels = read_table(spark, data_dir, "labels").where(~held_out())
    scores = score_quality(read_table(spark, data_dir, "documents"), train_labels)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select("doc_id", held_out(), "score", predicted.alias("predicted"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in five or more documents and report the counts per document."""
    documents = read_table(spark, data_dir, "documents")
    return apply_bitmaps(documents, build_keep_bitmaps(documents)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences of at most 2,048 tokens."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), get_default_tokenizer_file()
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on the documents outside the held-out split."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_language_model(documents.where(~held_out()))
    return identify_languages(documents, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return find_similarity_components(read_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document. Texts that share a passage have anchors in common."""
    fingerprints = fingerprint_documents(read_table(spark, data_dir, "documents"))
    return fingerprints.select(
        "doc_id", serialize_anchors(F.col("anchors")).alias("fingerprint")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the documents to 24 shards with balanced row counts, stratified by source."""
    records = select_id_and_text(
        read_table(spark, data_dir, "documents"), "source"
    ).select(
        "doc_id",
        "source",
        # A record is stored as an 8-byte length prefix followed by its text.
        (F.octet_length("text").cast("long") + 8).alias("size"),
        F.crc32("text").alias("text_crc32"),
    )
    return assign_shards(records, NUM_SHARDS).select(
        "row.doc_id",
        "row.size",
        "row.text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row.source",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every web page's main text, with weights fitted on pages that mark up their own."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, fit_weights(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 35 or more words and report the word counts per document."""
    documents = read_table(spark, data_dir, "documents")
    return remove_spans(documents, find_repeated_spans(documents)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or paraphrased."""
    documents = read_table(spark, data_dir, "documents")
    leaks = find_leaks(documents, read_table(spark, data_dir, "benchmark"))
    return build_contamination_report(documents, leaks)
