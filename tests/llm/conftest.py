"""Fixtures for the corpus operators."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import DOCUMENTS_SCHEMA, TextGenerator


@pytest.fixture(scope="session")
def typical_corpus(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> str:
    """Write a synthetic corpus with unusual whitespace, duplicates, shared lines and extreme IDs."""
    generator = TextGenerator(1)
    shared_line = "Ä " + generator.text(40)
    original = generator.text(150)
    texts = [
        None,
        "",
        " \t\n",
        "\n",
        "one",
        "One",
        "a b c d",
        "a\x0bb\x0cc\rd",
        "a\xa0b c d",
        "😀",
    ]
    texts += [
        f"{generator.text(30)}\r\n  {shared_line.title()}\t\n{shared_line}\n"
        for _ in range(6)
    ]
    texts += [
        original,
        original,
        *[generator.edited(original, num_edits) for num_edits in range(1, 9)],
    ]
    texts += ["ha " * 34, "ho " * 35, "hi " * 36, "x" * 100_000]
    doc_ids = [-(2**63), 2**63 - 1, *range(-3, len(texts))]
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in zip(doc_ids, reversed(texts))
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), corpus_dir / "documents.parquet"
    )
    return str(corpus_dir)
