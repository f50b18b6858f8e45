"""Assign documents to stratified shards that each match the corpus's source distribution.

Each source's rows are shuffled by a seeded hash and spaced evenly over the interval from 0 to 1.
Sorting all rows by that fractional rank interleaves the sources proportionally, so any contiguous
range of rows, including every shard and every part of a shard, matches the overall distribution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagelake.llm.frames import get_shuffle_partitions, store, uniform
from pagelake.operators.skew import join_summary, with_preceding_aggregates

_BUCKETS_PER_TASK = 16


def assign_shards(
    documents: DataFrame, num_shards: int, stratum_col: str = "source", seed: int = 0
) -> DataFrame:
    """Return each input `row` with its zero-based `shard` and consecutive zero-based `slot` in it.

    Shard row counts differ by at most one, and each shard has a proportional share of every stratum
    to within a few rows. The assignment depends only on the seed, the ids and the strata, so
    duplicate texts are distributed across shards like any other rows.

    Null is treated as its own stratum. Rows with a duplicate or null id each get a slot, with ties
    broken by a content hash. All columns are shuffled twice, so pass only those that are needed;
    `write_shards` moves the texts only once.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    keyed = store(
        documents.select(
            F.col(stratum_col).alias("stratum"),
            uniform(seed, F.col("doc_id").cast("long")).alias("draw"),
            F.struct("*").alias("row"),
        )
    )
    num_rows = keyed.count()
    tie_breakers = [F.col("row.doc_id"), F.xxhash64(F.to_json("row"))]

    # Without a per-stratum offset, all single-row strata would be assigned to the middle shard.
    stratum_offset = uniform(seed + 1, F.col("stratum"))
    stratum_counts = keyed.groupBy("stratum").count()
    ranked = join_summary(
        _rank_within_group(keyed, ["stratum"], tie_breakers),
        stratum_counts,
        ["stratum"],
    )
    fractional_ranks = ranked.select(
        ((F.col("rank") + stratum_offset) / F.col("count")).alias("draw"), "row"
    )
    global_ranks = _rank_within_group(
        store(fractional_ranks).withColumn("corpus", F.lit(0)), ["corpus"], tie_breakers
    )

    shard = F.call_function("div", F.col("rank") * num_shards, F.lit(max(num_rows, 1)))
    shard_start = F.call_function(
        "div", shard * num_rows + num_shards - 1, F.lit(num_shards)
    )
    return global_ranks.select(
        "row",
        shard.cast("int").alias("shard"),
        (F.col("rank") - shard_start).alias("slot"),
    )


def write_shards(
    documents: DataFrame,
    output_dir: str,
    num_shards: int,
    stratum_col: str = "source",
    seed: int = 0,
) -> None:
    """Write `slot` and a `document` struct of all input columns to `output_dir/shard=N` as Parquet.

    Reading a shard's files in name order yields its rows in slot order. Rows with the same stratum
    and id, including nulls, are treated as one document and share a slot. `output_dir` must not
    already exist.
    """
    key_cols = [F.col("doc_id").cast("long"), F.col(stratum_col).alias("stratum")]
    assignments = assign_shards(
        documents.select(*key_cols).distinct(), num_shards, "stratum", seed
    )
    sharded = join_summary(
        documents.select(*key_cols, F.struct("*").alias("document")),
        assignments.select("row.*", "shard", "slot"),
        ["doc_id", "stratum"],
    )
    ordered = sharded.select("shard", "slot", "document").orderBy("shard", "slot")
    ordered.write.partitionBy("shard").parquet(output_dir)


def _rank_within_group(
    df: DataFrame, group_cols: Sequence[str], tie_breakers: Sequence[Column]
) -> DataFrame:
    """Add each row's zero-based `rank` within its group, ordered by `draw`.

    `draw` is uniformly distributed, so equal-width ranges split even the largest group into small
    buckets. A row's rank is its position in its bucket plus the row count of all preceding buckets.
    """
    num_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(df)
    bucketed = df.withColumn("bucket", F.floor(F.col("draw") * num_buckets).cast("int"))
    bucket_counts = bucketed.groupBy(*group_cols, "bucket").count()
    bucket_offsets = with_preceding_aggregates(
        bucket_counts, group_cols, F.col("bucket"), before=(F.sum, F.col("count"))
    )
    bucket_window = Window.partitionBy(*group_cols, "bucket").orderBy(
        "draw", *tie_breakers
    )
    return join_summary(
        bucketed, store(bucket_offsets.drop("count")), [*group_cols, "bucket"]
    ).withColumn(
        "rank", F.coalesce("before", F.lit(0)) + F.row_number().over(bucket_window) - 1
    )
