"""Helpers for building and reading small synthetic test corpora."""

import random
import re
from itertools import accumulate

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": "ka ki ku ta ti to na ni mo ra ri sa".split(),
    "bb": "sch ber ung ein lich ver äu ge heit zu".split(),
    "cc": "ción ado que ña es ll mente ó ga rr".split(),
}
# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row keep rank spans score size first block cell words lines verdict a.b".split()
)


class TextGenerator:
    """Generates synthetic text in one language with Zipf-like word frequencies."""

    def __init__(self, seed: int = 0, lang: str = "aa"):
        vocab_rng = random.Random(lang)
        self.vocabulary = [
            "".join(
                vocab_rng.choices(SYLLABLES[lang], k=min(1 + rank.bit_length() // 3, 5))
            )
            for rank in range(8000)
        ]
        self.weights = list(accumulate(1 / (rank + 3) for rank in range(8000)))
        self.random = random.Random(seed)

    def words(self, num_words: int) -> list[str]:
        """Sample `num_words` words from the vocabulary."""
        return self.random.choices(
            self.vocabulary, cum_weights=self.weights, k=num_words
        )

    def text(self, num_words: int) -> str:
        """Generate a text of `num_words` words with random sentence breaks."""
        return " ".join(
            w + "." * (self.random.random() < 0.1) for w in self.words(num_words)
        )

    def edited(self, text: str, num_edits: int) -> str:
        """Return `text` with `num_edits` randomly chosen words resampled."""
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = self.words(1)[0]
        return " ".join(words)


def make_documents_df(spark, rows, num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from texts (IDs start at 0) or tuples of leading columns."""
    records = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in records], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Append `CONFLICTING_COLUMNS`, each with its own name as a literal value."""
    return df.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def split_on_whitespace(text: str | None) -> list[str]:
    """Split `text` on ASCII whitespace, treating None as empty."""
    return re.findall(r"[^ \t-\r]+", text or "")


def read_rows(corpus_dir: str, table_name: str) -> list[dict]:
    """Read a corpus Parquet table as a list of dicts."""
    return pq.read_table(f"{corpus_dir}/{table_name}.parquet").to_pylist()


def run_sql(corpus_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the corpus's `documents` table."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table()
