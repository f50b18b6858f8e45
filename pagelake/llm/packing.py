"""Pack document pieces into training sequences, using best-two-fit bin packing to reduce padding.

Each sequence is first filled greedily with the longest piece that still fits. Its shortest piece is
then replaced by the best-fitting pair of unpacked pieces, if that leaves less padding (Friesen and
Langston, "Analysis of a compound bin packing algorithm", SIAM J. Discrete Math. 1991). Pieces are
hash-partitioned into groups of bounded size that are packed in parallel. Every group has the length
distribution of the corpus, so the overhead is about one partly filled sequence per group.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.llm.frames import store
from pagelake.llm.words import counts_to_offsets, counts_to_segment_ids

_SEQUENCE_BITS = 32


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, pieces_per_group: int = 8192
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, packing sequences contiguously from 0.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`, as produced by
    `tokenize_into_pieces`. Existing `sequence_id` and `offset` columns are replaced, and others are
    passed through. Pieces of equal length are placed in order of `doc_id` and `piece`. Every row is
    packed, even if its id is null or duplicated.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = store(pieces.select(F.struct("*").alias("row")))
    num_groups = max(1, -(-rows.count() // pieces_per_group))
    # Salt null-id rows with their content, so that they do not all end up in one group.
    null_id_salt = F.when(F.col("row.doc_id").isNull(), F.to_json("row"))
    group_hash = F.xxhash64("row.doc_id", "row.piece", "row.length", null_id_salt)

    def pack_group(group: pa.Table) -> pa.Table:
        table = pa.Table.from_struct_array(group["row"])
        table = table.sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "piece")]
        )
        sequences = list(best_two_fit(table["length"].to_pylist(), capacity))
        counts = np.array([len(sequence) for sequence in sequences])
        lengths = np.concatenate(sequences)
        sequence_indices = counts_to_segment_ids(counts)
        starts = counts_to_offsets(lengths)[:-1]
        offsets = starts - starts[counts_to_offsets(counts)[sequence_indices]]
        length_order = np.argsort(lengths, kind="stable")
        base_id = group["group"][0].as_py() << _SEQUENCE_BITS
        table = table.append_column(
            "sequence_id", pa.array(base_id + sequence_indices[length_order])
        )
        return table.append_column("offset", pa.array(offsets[length_order]))

    schema = (
        rows.select("row.*").schema.add("sequence_id", "long").add("offset", "long")
    )
    grouped = rows.withColumn("group", F.pmod(group_hash, F.lit(num_groups))).groupBy(
        "group"
    )
    return grouped.applyInArrow(pack_group, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids`, `doc_ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def best_two_fit(lengths: Iterable[int], capacity: int) -> Iterator[list[int]]:
    """Pack `lengths` with best-two-fit and yield the piece lengths in each sequence."""
    pool = _PiecePool(lengths)
    if pool.lengths and not 1 <= pool.lengths[0] <= pool.lengths[-1] <= capacity:
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens.")
    while pool.lengths:
        selected, remaining = [], capacity
        while length := pool.longest_within(remaining):
            selected.append(pool.take(length))
            remaining -= length
        if remaining and (
            pair := pool.tightest_pair(selected[-1], selected[-1] + remaining)
        ):
            replaced = selected.pop()
            selected += map(pool.take, pair)
            pool.put_back(replaced)
        yield selected


class _PiecePool:
    """Multiset of unpacked pieces, stored as distinct ascending `lengths` and their `counts`."""

    def __init__(self, lengths: Iterable[int]):
        self.counts = Counter(lengths)
        self.lengths = sorted(self.counts)

    def longest_within(self, capacity: int) -> int | None:
        index = bisect_right(self.lengths, capacity)
        return self.lengths[index - 1] if index else None

    def tightest_pair(self, best_sum: int, capacity: int) -> tuple[int, int] | None:
        """Return the two lengths with the largest sum above `best_sum` and up to `capacity`, if any.

        Ties go to the most balanced pair, which saves the shortest pieces for small gaps.
        """
        best_pair = None
        start = bisect_right(self.lengths, best_sum // 2)
        end = bisect_left(self.lengths, capacity)
        for longer in self.lengths[start:end]:
            max_shorter = longer if self.counts[longer] > 1 else longer - 1
            shorter = self.longest_within(min(capacity - longer, max_shorter))
            if shorter and longer + shorter > best_sum:
                best_pair = (longer, shorter)
                best_sum = longer + shorter
                if best_sum == capacity:
                    break
        return best_pair

    def take(self, length: int) -> int:
        self.counts[length] -= 1
        if not self.counts[length]:
            del self.lengths[bisect_left(self.lengths, length)]
        return length

    def put_back(self, length: int) -> None:
        if not self.counts[length]:
            insort(self.lengths, length)
        self.counts[length] += 1
