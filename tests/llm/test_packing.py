"""Tests for tokenization and for lossless, space-efficient sequence packing."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pagelake.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from pagelake.llm.queries import packed_pieces
from pagelake.llm.tokens import get_default_tokenizer_file, tokenize_into_pieces
from tests.llm.corpora import TextGenerator, make_documents_df, with_conflicting_columns


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_concatenated_pieces_match_full_text_tokenization(spark, name, monkeypatch):
    monkeypatch.setattr("pagelake.llm.tokens._SLICE_BYTES", 2000)
    monkeypatch.setattr("pagelake.llm.tokens._CACHE_BYTES", 20_000)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(0)
    fragments = [
        *"    \n\t\r\x1c\x85\xa0  　aé7.'😀中\x00",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    texts += [None, "", " ", TextGenerator().text(60_000), "x" * 50_000]
    token_ids_by_doc = defaultdict(list)
    for row in (
        tokenize_into_pieces(make_documents_df(spark, texts), tokenizer_path, 64)
        .orderBy("piece")
        .collect()
    ):
        assert row.start == len(token_ids_by_doc[row.doc_id])
        assert row.length == 64 or (row.piece == 0 and 0 < row.length < 64)
        token_ids_by_doc[row.doc_id] += unpack_token_ids(row.ids)
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [t or "" for t in texts], False, False
    )
    assert token_ids_by_doc == {
        doc_id: [*encoding.ids, 0] for doc_id, encoding in enumerate(encodings)
    }


def test_best_two_fit_swaps_shortest_piece_for_tighter_pair():
    # Greedy packing alone gives 5 + 4, then 4 + 3 + 2, and a third sequence for the last 2.
    assert list(best_two_fit([5, 4, 4, 3, 2, 2], 10)) == [[5, 3, 2], [4, 4, 2]]
    assert list(best_two_fit([7, 5, 4], 10)) == [[5, 4], [7]]
    with pytest.raises(ValueError):
        list(best_two_fit([11], 10))


@settings(max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=40))
def test_every_piece_is_packed_once_within_capacity(lengths):
    sequences = list(best_two_fit(lengths, 30))
    assert Counter(length for sequence in sequences for length in sequence) == Counter(
        lengths
    )
    assert all(0 < sum(sequence) <= 30 for sequence in sequences)


def test_pieces_round_trip_with_nulls_duplicates_and_conflicting_columns(spark):
    generator = TextGenerator()
    rows = [
        (doc_id, generator.text(generator.random.randrange(90)))
        for doc_id in range(300)
    ]
    rows += [rows[0], (None, "no id"), (None, "no id"), (400, None), (401, "")]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    pieces_df = tokenize_into_pieces(docs_df, get_default_tokenizer_file(), 99)
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df), 99, pieces_per_group=100
    )
    unpacked_pieces = Counter()
    for sequence in assemble_sequences(packed_df).collect():
        token_ids = unpack_token_ids(sequence.ids)
        assert len(token_ids) <= 99 and sequence.offsets[0] == 0
        pieces = np.split(token_ids, sequence.offsets[1:])
        unpacked_pieces.update(zip(sequence.doc_ids, map(tuple, pieces)))
    assert unpacked_pieces == Counter(
        (row.doc_id, tuple(unpack_token_ids(row.ids))) for row in pieces_df.collect()
    )


def test_sequence_count_is_near_lower_bound(spark, typical_corpus):
    pieces = packed_pieces(spark, typical_corpus).collect()
    min_sequences = -(-sum(piece.length for piece in pieces) // 2048)
    assert len({piece.sequence_id for piece in pieces}) <= min_sequences + 2


def test_empty_input_returns_empty_output(spark):
    assert pack_pieces(
        tokenize_into_pieces(make_documents_df(spark, []), get_default_tokenizer_file())
    ).isEmpty()
