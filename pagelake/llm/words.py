"""Vectorised tokenisation and word hashing that avoids creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Slices of this size keep intermediate arrays in the CPU cache and bound task memory.
_SLICE_BYTES = 1 << 19
_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
    slice_bytes: int = _SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices holding about `slice_bytes` of `column`. Longer texts are never split."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch[column]).to_numpy())
        slice_starts = np.flatnonzero(np.diff(end_offsets // slice_bytes, prepend=-1))
        for start, end in zip(slice_starts, [*slice_starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def get_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their boundary offsets."""
    _, offsets_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the last segment's end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, repeating id `i` `counts[i]` times."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that start at `starts[i]` and have length `counts[i]`."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment `values[offsets[i]:offsets[i + 1]]`. Segments must cover all values."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def pack_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack `values` into a binary column with one segment per row."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a hash of each full sliding window `hashes[i:i + window_size]`."""

    def polynomial_hashes(size: int) -> np.ndarray:
        if size == 1:
            return hashes
        half = size // 2
        half_hashes = polynomial_hashes(half)
        combined = (
            half_hashes[:-half] * pow(_GOLDEN_RATIO, half, 1 << 64) + half_hashes[half:]
        )
        return (
            combined[:-1] * _GOLDEN_RATIO + hashes[size - 1 :] if size % 2 else combined
        )

    return mix64(polynomial_hashes(window_size))


class TokenizedTexts(NamedTuple):
    """Word spans: word `i` is `data[starts[i]:ends[i]]`; text `t` starts at word `offsets[t]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that depends only on the word's bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        first_block = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_block + lengths.view(np.uint64) * _GOLDEN_RATIO)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            bytes_left = lengths[pending] - offset
            block = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            )
            hashes[pending] = mix64(hashes[pending] + block)
            pending = pending[bytes_left > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                padded[self.starts[index] : self.ends[index]]
            )
        return hashes


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | is_between(data, "\t", "\r")


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_one_of(data: np.ndarray, characters: str) -> np.ndarray:
    """Return a mask of the bytes that match a small set of ASCII characters."""
    return np.logical_or.reduce([data == ord(character) for character in characters])


def split_words(texts: pa.Array, fold_ascii: bool = False) -> TokenizedTexts:
    """Split texts on ASCII whitespace, lowercasing A-Z if `fold_ascii` is set."""
    data, offsets = get_text_bytes(texts)
    if fold_ascii:
        data = data + is_between(data, "A", "Z") * np.uint8(0x20)
    return _words_from_mask(data, offsets, ~is_space(data))


def split_terms(texts: pa.Array, digits: bool = True) -> TokenizedTexts:
    """Split texts into lowercase terms of Unicode letters, marks and, optionally, digits."""
    separators = r"[^\x00-\x7F\pL\pM\pN]" if digits else r"[^\x00-\x7F\pL\pM]"
    data, offsets = get_text_bytes(
        pc.utf8_lower(pc.replace_substring_regex(texts, separators, " "))
    )
    mask = is_between(data, "a", "z") | (data >= 0x80)
    return _words_from_mask(
        data, offsets, mask | is_between(data, "0", "9") if digits else mask
    )


def _words_from_mask(
    data: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> TokenizedTexts:
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(mask[:-1], mask[1:], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(mask & ~continues_word[:-1])
    ends = np.flatnonzero(mask & ~continues_word[1:]) + 1
    return TokenizedTexts(data, starts, ends, np.searchsorted(starts, offsets))
