"""Row digests for comparing tables without shuffling full rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit digest of the column values as two 64-bit hashes.

    Spark's hash skips nulls, so each value is preceded by a null flag. Without it, swapping a
    value with a null in an adjacent column would not change the digest.
    """
    hash_inputs = [expr for name in columns for expr in (F.isnull(name), F.col(name))]
    return [F.xxhash64(F.lit(salt), *hash_inputs) for salt in range(2)]
