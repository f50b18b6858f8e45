"""Filter, list and count the partitions of a table.

A partition is the unit of overwrite and replication. Partition lists are small enough to collect
to the driver: Spark holds the same list whenever it reads or writes the table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pagelake.session import override_write_settings

MAX_PARTITIONS = 100_000

_MAX_UNSHUFFLED_PARTITIONS = 7
_MIN_ROWS_PER_FILE = 20_000


def filter_partitions(
    rows: DataFrame, values: Iterable[str] | None, column: str = "dt"
) -> DataFrame:
    """Return the rows in the given partitions, or all rows if `values` is None."""
    return rows if values is None else rows.where(F.col(column).isin(list(values)))


def get_distinct_partitions(rows: DataFrame, column: str = "dt") -> DataFrame:
    """Return the distinct non-null partition values."""
    return rows.select(column).where(F.col(column).isNotNull()).distinct()


def collect_partition_summary(summary: DataFrame) -> list[Row]:
    """Collect a summary with one row per partition to the driver.

    Partition values are unvalidated strings. If there are more than `MAX_PARTITIONS`, for example
    when a feed sends timestamps instead of dates, fail fast rather than run out of memory.
    """
    collected = summary.limit(MAX_PARTITIONS + 1).collect()
    if len(collected) > MAX_PARTITIONS:
        raise ValueError(
            f"{summary.columns[0]} has over {MAX_PARTITIONS:,} partition values"
        )
    return collected


def list_partitions(rows: DataFrame, column: str = "dt") -> list[str]:
    """Return the result of `get_distinct_partitions` as a sorted list."""
    return sorted(
        value
        for (value,) in collect_partition_summary(get_distinct_partitions(rows, column))
    )


def count_rows_per_partition(
    rows: DataFrame, values: Iterable[str], column: str = "dt"
) -> dict[str, int]:
    """Return the row count of each given partition, with 0 for empty partitions."""
    counts = dict.fromkeys(sorted(values), 0)
    if counts:
        counts.update(
            filter_partitions(rows, counts, column).groupBy(column).count().collect()
        )
    return counts


def repartition_for_write(
    rows: DataFrame, partitions: int | None = None, column: str = "dt"
) -> DataFrame:
    """Prepare rows for a partitioned write. `partitions` is the output partition count, if known.

    Each task writes one file per partition value it holds. For a few partitions that is cheaper
    than a shuffle. Otherwise the rows are rebalanced, which sends each small partition to a single
    task and splits large ones across as many tasks as needed.
    """
    if partitions is not None and partitions <= _MAX_UNSHUFFLED_PARTITIONS:
        return rows
    return rows.hint("rebalance", column)


def repartition_if_fragmented(stored_df: DataFrame, column: str = "dt") -> DataFrame:
    """Apply `repartition_for_write` to rows read directly from storage if they are fragmented.

    A scan of the partition column estimates the files that would be written without a shuffle. The
    rows are shuffled only if those files would be small on average.
    """
    file_row_counts = stored_df.groupBy(F.spark_partition_id(), column).count()
    with override_write_settings(stored_df.sparkSession):
        avg_rows_per_file = file_row_counts.agg(F.avg("count")).first()[0] or 0
    if avg_rows_per_file >= _MIN_ROWS_PER_FILE:
        return stored_df
    return repartition_for_write(stored_df, column=column)
