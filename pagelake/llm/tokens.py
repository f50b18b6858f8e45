"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pagelake.llm.frames import Batches, select_id_and_text
from pagelake.llm.words import (
    is_between,
    is_one_of,
    counts_to_offsets,
    counts_to_segment_ids,
    pack_segments,
    concat_ranges,
    get_text_bytes,
    iter_text_slices,
)

PIECE_SCHEMA = "doc_id LONG, piece INT, start LONG, length LONG, ids BINARY"

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SLICE_BYTES = 1 << 21
_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 2048
# A byte-level tokenizer always has a token boundary between a letter and any of these characters.
_WORD_TERMINATORS = ".,;:!?\n"

Encoder = Callable[[pa.Array], pa.Array]


def get_default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer file in `$TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    max_length: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize documents and return one row per `piece`, with its `start`, `length` and `ids`.

    Each text is encoded without adding special tokens, then `eos_token_id` is appended; a null or
    empty text yields only that token. Only documents longer than `max_length` tokens are split, and
    every piece is full length except possibly the first. `ids` holds little-endian unsigned 32-bit
    integers. Rows are processed independently, so document ids may be null or duplicated.

    `tokenizer_file` is in the `tokenizers` library's format and is read only on the driver. As in
    that library, a special token that appears literally in a text is encoded as that token.
    """
    if max_length < 1:
        raise ValueError("A piece must hold at least one token.")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    token_byte_lengths = _get_token_byte_lengths(json.loads(tokenizer_json))
    eos_bytes = np.array([eos_token_id], _TOKEN_ID_DTYPE).tobytes()

    def tokenize(batches: Batches) -> Batches:
        encode = None
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            encode = encode or _build_encoder(tokenizer_json, token_byte_lengths)
            token_ids = pc.binary_join_element_wise(
                encode(batch["text"]), eos_bytes, b""
            )
            yield _split_into_pieces(batch["doc_id"], token_ids, max_length)

    return select_id_and_text(documents).mapInArrow(tokenize, PIECE_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.Array, max_length: int
) -> pa.RecordBatch:
    data, byte_offsets = get_text_bytes(token_ids)
    token_counts = np.diff(byte_offsets) // _TOKEN_ID_DTYPE.itemsize
    piece_counts = -(-token_counts // max_length)
    doc_indices = counts_to_segment_ids(piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        token_counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_length
    )
    lengths = np.minimum(ends, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": pack_segments(
                data, counts_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize
            ),
        }
    )


def _get_token_byte_lengths(config: dict) -> np.ndarray | None:
    """Return each token's byte length, or None if `_pretokenize` could change the tokenization."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens", [])
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
        or pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or not all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
        or any(
            t["lstrip"] or t["rstrip"] or {" ", *_WORD_TERMINATORS} & {*t["content"]}
            for t in added_tokens
        )
    ):
        return None
    lengths_by_id = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths_by_id |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.bincount(list(lengths_by_id), list(lengths_by_id.values())).astype(
        np.int32
    )


def _build_encoder(
    tokenizer_json: str, token_byte_lengths: np.ndarray | None
) -> Encoder:
    """Return a function that encodes texts as packed token ids.

    If `token_byte_lengths` is given, each distinct word is tokenized once and cached. This produces
    the same ids several times faster, since most words are cache hits.
    """
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cached_words, cached_ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def encode_texts(texts: pa.Array) -> pa.Array:
        encodings = tokenizer.encode_batch_fast(
            _as_list(texts), add_special_tokens=False
        )
        return pa.array(
            [
                np.array(encoding.ids, _TOKEN_ID_DTYPE).tobytes()
                for encoding in encodings
            ],
            pa.binary(),
        )

    def encode_words(words: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = words.slice(start, _WORDS_PER_CALL)
            (encoding,) = tokenizer.encode_batch_fast(
                [_as_list(word_batch)], is_pretokenized=True, add_special_tokens=False
            )
            token_ids = np.array(encoding.ids, _TOKEN_ID_DTYPE)
            # Tokens cover every input byte, so their lengths determine where each word's ids end.
            token_offsets = np.searchsorted(
                counts_to_offsets(token_byte_lengths[token_ids]),
                get_text_bytes(word_batch)[1],
            )
            yield pack_segments(token_ids, token_offsets)

    def encode_texts_cached(texts: pa.Array) -> pa.Array:
        nonlocal cached_words, cached_ids
        words, word_offsets = _pretokenize(texts)
        # Look up the cached words in this slice's dictionary to avoid building a hash table of the
        # entire cache.
        cache_indices = np.full(len(words.dictionary) + 1, -1)
        cache_indices[pc.index_in(cached_words, words.dictionary).fill_null(-1)] = (
            np.arange(len(cached_ids))
        )
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(cached_ids) + np.arange(len(cache_misses))
        new_words = words.dictionary.take(cache_misses)
        cached_words = pa.concat_arrays([cached_words, new_words])
        cached_ids = pa.concat_arrays([cached_ids, *encode_words(new_words)])
        data, byte_offsets = get_text_bytes(
            cached_ids.take(cache_indices[:-1]).take(words.indices)
        )

        if cached_words.nbytes + cached_ids.nbytes > _CACHE_BYTES:
            # Evict the newest entries, since the words seen first are the most frequent.
            num_retained = (len(cached_words) - len(cache_misses)) // 2
            cached_words, cached_ids = (
                cached_words[:num_retained],
                cached_ids[:num_retained],
            )
        return pack_segments(data, byte_offsets[word_offsets])

    return encode_texts if token_byte_lengths is None else encode_texts_cached


def _pretokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split before each space followed by non-whitespace, and between a word and its terminator."""
    data, byte_offsets = get_text_bytes(texts)
    # In UTF-8, all non-ASCII whitespace starts with one of the bytes C2, E1, E2 and E3.
    is_visible = is_between(data, "!", "~") | (
        (data > 0xC2) & ((data < 0xE1) | (data > 0xE3))
    )
    is_word_start = (data[:-1] == 0x20) & is_visible[1:]
    is_word_end = is_between(data[:-1], "a", "z") & is_one_of(
        data[1:], _WORD_TERMINATORS
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_word_start
    is_boundary[1:-1] |= is_word_end
    is_boundary[byte_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pack_segments(data, boundaries).view(pa.string())
    return words.dictionary_encode(), np.searchsorted(boundaries, byte_offsets)


def _as_list(values: pa.Array) -> list:
    return values.to_numpy(zero_copy_only=False).tolist()
