"""Deduplicate rows, keeping the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`. Null keys are kept; null values sort lowest.

    Spark optimises `row_number() = 1` by keeping one row per key in each task before the
    shuffle, so a hot key with many versions is not a bottleneck.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(F.desc_nulls_last, order_by))
    return (
        df.withColumn("_recency", F.row_number().over(newest_first))
        .where(F.col("_recency") == 1)
        .drop("_recency")
    )
