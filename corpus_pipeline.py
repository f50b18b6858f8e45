"""Turn raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS NEW_FOLDER

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. Its result
is written to Parquet and read back, so losing an executor never recomputes an earlier stage.
All stages except the last preserve their input columns, including any extra ones, and every stage
accepts an empty DataFrame.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.llm.decontamination import drop_contaminated, find_leaks
from pagelake.llm.frames import store
from pagelake.llm.jaccard_join import drop_near_duplicates
from pagelake.llm.language import fit_language_model, filter_by_language
from pagelake.llm.line_dedup import drop_repeated_lines
from pagelake.llm.packing import assemble_sequences, pack_pieces
from pagelake.llm.tables import held_out, read_table
from pagelake.llm.tokens import get_default_tokenizer_file, tokenize_into_pieces
from pagelake.session import build_session


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the languages learned from the labelled documents.

    Rows whose text is null, empty or has no letters are dropped. A null `lang` only excludes a row
    from training. If there is no usable training data, every row that contains a letter is kept.
    """
    model = fit_language_model(docs.where(~held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return filter_by_language(docs, model)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines that appear in five or more documents, and recompute `n_chars`.

    A row is dropped only if this leaves it blank. Null text stays null and keeps its `n_chars`.
    """
    n_chars = F.coalesce(F.length("text").cast("long"), "n_chars")
    return drop_repeated_lines(docs).withColumn("n_chars", n_chars)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each cluster.

    Rows with no words or no id are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains an item from the corpus's benchmark. Null texts are kept."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into pieces of token `ids` and assign them positions in 2,048-token sequences.

    Null or empty text produces a single piece containing the end-of-document token id.
    """
    pieces = tokenize_into_pieces(docs, get_default_tokenizer_file())
    packed = pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")))
    return packed.select(*[name for name in packed.columns if name != "ids"], "ids")


PIPELINE_STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("pack", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the corpus's documents, and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Write a corpus's training sequences as Parquet."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    with build_session("corpus-pipeline") as spark:
        assemble_sequences(run_pipeline(spark, args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()
