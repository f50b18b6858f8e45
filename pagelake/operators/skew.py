"""Compute per-group aggregates for skewed groups that may be too large for one task.

A window over a group puts all of its rows in one task. A single feed, day, table or publisher can
account for much of the data, so aggregates are computed first and then joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# With 1,024 positions per block, even the sparsest 32-bit positions yield only four million blocks.
_BLOCK_BITS = 10


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a summary that has one row per key, using null-safe equality.

    Adaptive query execution broadcasts the summary if it is small at runtime, and otherwise splits
    skewed partitions. Splitting requires both sides to be shuffled for the join itself. Null-safe
    join keys guarantee this, whereas a plain equi-join would reuse the summary's aggregation shuffle.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        summary.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    **aggregates: tuple[Callable[[str], Column], Column],
) -> DataFrame:
    """Add running sums, minima or maxima over the preceding positions in each row's group.

    `rows` has one row per group and 32-bit `position`. Each aggregate is specified as, for example,
    `total=(F.sum, F.col("amount"))`, and is null on a group's first row. One window runs within
    blocks of positions and another across the blocks, so both are bounded in size.
    """

    def aggregate_preceding(
        partition_keys: Sequence[str], order_by: Column
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_keys).orderBy(order_by)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(preceding_window)
            for name, (agg_fn, _) in aggregates.items()
        }

    block_keys = [*keys, "_block"]
    values = {name: value for name, (_, value) in aggregates.items()}
    block_rows = rows.withColumns(
        {"_block": F.shiftright(position, _BLOCK_BITS), **values}
    )
    carryover_rows = (
        block_rows.groupBy(*block_keys)
        .agg(*[agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()])
        .withColumns(
            {**aggregate_preceding(keys, F.col("_block")), "_inherited": F.lit(True)}
        )
    )
    # The carryover row from preceding blocks has a null position, so it sorts first in its block.
    return (
        block_rows.unionByName(carryover_rows, allowMissingColumns=True)
        .withColumns(aggregate_preceding(block_keys, position.asc_nulls_first()))
        .where(F.col("_inherited").isNull())
        .drop("_block", "_inherited")
    )
