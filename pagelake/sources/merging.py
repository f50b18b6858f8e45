"""Upserts and deletes for Parquet tables with one row per key.

Only partitions with changed rows are rewritten. Existing rows are joined to the updates by key,
so they are never shuffled when Spark finds the updates small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagelake.operators.latest import get_latest_per_key
from pagelake.operators.partitions import repartition_for_write
from pagelake.operators.skew import join_summary
from pagelake.schemas import TEXT, extend_schema
from pagelake.session import materialize
from pagelake.sources.parquet import ParquetTable

DEFAULT_BUCKETS = 16

_BUCKET_PREFIX = "bucket_of_"

# Takes the existing rows for a set of keys and their updates, and returns the rows to write.
MergeRule = Callable[[DataFrame, DataFrame], DataFrame]


def keep_latest_rule(keys: Sequence[str], order_by: Sequence[str]) -> MergeRule:
    """Build a rule that keeps the row with the greatest `order_by` per key; updates win ties.

    The resulting merge is idempotent and, apart from ties, independent of arrival order.
    """

    def keep_latest(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        df = updates_df.withColumn("_is_new", F.lit(True)).unionByName(
            existing_df, allowMissingColumns=True
        )
        return (
            get_latest_per_key(df, keys, [*order_by, "_is_new"])
            .where("_is_new")
            .drop("_is_new")
        )

    return keep_latest


def merge(
    table: ParquetTable,
    updates_df: DataFrame,
    keys: Sequence[str],
    rule: MergeRule | None = None,
    removed: DataFrame | None = None,
) -> None:
    """Upsert rows with unique keys and non-null partition values, creating the table if needed.

    Without a `rule`, each update replaces the existing row with the same key. `removed` holds the
    keys and partition values of rows to delete, unless they are also upserted.
    """
    column = table.partition_column
    table.create(updates_df.schema)
    updates_df, partitions = _materialize_with_partitions(updates_df, column)
    if rule and (existing_df := table.read(partitions)).inputFiles():
        matched_df = join_summary(
            existing_df, updates_df.select(*keys), keys, "left_semi"
        )
        updates_df, partitions = _materialize_with_partitions(
            rule(matched_df, updates_df), column
        )
    changed_keys_df = updates_df.select(*keys)
    if removed is not None:
        removed, delete_partitions = _materialize_with_partitions(removed, column)
        changed_keys_df = changed_keys_df.union(removed.select(*keys))
        partitions = sorted({*partitions, *delete_partitions})
    if partitions:
        unchanged_df = join_summary(
            table.read(partitions), changed_keys_df, keys, "left_anti"
        )
        table.replace(
            unchanged_df.unionByName(
                repartition_for_write(updates_df, len(partitions), column)
            ),
            partitions,
        )


class KeyedTable:
    """A table with one row per key and no natural partition column, hash-bucketed by key.

    The number of `buckets` is fixed at creation and stored with the table. A merge rewrites every
    bucket containing a changed row, so, table size permitting, the bucket count should be much
    larger than the number of keys a typical merge changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        buckets: int | None = None,
    ):
        self.keys = list(keys)
        self.buckets = buckets or DEFAULT_BUCKETS
        if (existing_table := ParquetTable(spark, path)).exists():
            self.buckets = int(
                existing_table.schema.names[-1].removeprefix(_BUCKET_PREFIX)
            )
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"{path} was created with {self.buckets} buckets, not {buckets}"
            )
        self._bucket = f"{_BUCKET_PREFIX}{self.buckets}"
        self._table = ParquetTable(spark, path, partition_column=self._bucket)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self._table.create(extend_schema(schema, **{self._bucket: TEXT}))

    def read(self) -> DataFrame:
        """Read all rows, omitting the bucket column."""
        return self._table.read().drop(self._bucket)

    def merge(
        self,
        updates_df: DataFrame,
        rule: MergeRule | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert rows into their buckets and delete any `removed` keys that are not upserted."""
        removed = None if removed is None else self._bucketed(removed)
        merge(self._table, self._bucketed(updates_df), self.keys, rule, removed)

    def _bucketed(self, df: DataFrame) -> DataFrame:
        # Shuffle partitioning uses the same hash, so each merge task writes to only a few buckets.
        bucket = F.pmod(F.hash(*self.keys), F.lit(self.buckets)).cast("string")
        return df.withColumn(self._bucket, bucket)


def _materialize_with_partitions(
    df: DataFrame, column: str
) -> tuple[DataFrame, list[str]]:
    """Materialize `df` so Spark knows its size, and return it with its sorted partition values."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.collect_set(column).alias("values"))
    )
    return materialized_df, sorted(observation.get["values"])
