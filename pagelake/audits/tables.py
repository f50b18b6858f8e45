"""Count, profile and compare day-partitioned tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from pagelake.functions.digests import row_digest
from pagelake.operators.records import staged_rows
from pagelake.schemas import GAMES_DATASET, DatasetSpec
from pagelake.sources.table import Table


def count_rows_by_day(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows for each non-null day in any table, with one `<label>_rows` column per table."""
    labelled_dfs = [
        df.select("dt", F.lit(label).alias("label")) for label, df in tables.items()
    ]
    return (
        reduce(DataFrame.union, labelled_dfs)
        .where(F.col("dt").isNotNull())
        .groupBy("dt")
        .agg(
            *[
                F.count_if(F.col("label") == label).alias(f"{label}_rows")
                for label in tables
            ]
        )
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row, null and exact distinct counts and min/max value or length by day and column."""
    integer_columns = [
        name for name in columns if isinstance(df.schema[name].dataType, IntegralType)
    ]
    text_columns = [name for name in columns if name not in integer_columns]
    value = F.col("value")

    def build_profile(names: list[str], measure: Column) -> DataFrame:
        # Pre-aggregate by value to distribute a column's distinct values across the cluster.
        return (
            df.select("dt", F.posexplode(F.array(*names)).alias("column", "value"))
            .groupBy("dt", "column", "value")
            .count()
            .groupBy("dt", F.lit(names)[F.col("column")].alias("column_name"))
            .agg(
                F.sum("count").alias("row_count"),
                F.sum(F.when(value.isNull(), F.col("count")).otherwise(0)).alias(
                    "null_count"
                ),
                F.count(value).alias("distinct_count"),
                F.min(measure).cast("long").alias("min_value"),
                F.max(measure).cast("long").alias("max_value"),
            )
        )

    column_groups = [(integer_columns, value), (text_columns, F.length(value))]
    return reduce(
        DataFrame.union,
        [build_profile(names, measure) for names, measure in column_groups if names],
    )


def serving_drift(
    source: DataFrame, serving: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the serving table's missing, extra and changed keys and duplicate rows per day.

    Assumes the source has one row per day and key. Rows are compared by 128-bit digest, so only
    keys and digests are shuffled.
    """
    digest_columns = {
        f"digest_{index}": part for index, part in enumerate(row_digest(source.columns))
    }

    def compute_digests(df: DataFrame, is_source: bool) -> DataFrame:
        hashed = df.withColumns({"is_source": F.lit(is_source), **digest_columns})
        return hashed.where(F.col("dt").isNotNull()).select(
            "dt", *keys, "is_source", *digest_columns
        )

    in_source = F.col("source_rows") > 0
    in_serving = F.col("serving_rows") > 0
    drift_columns = ["missing_keys", "extra_keys", "changed_keys", "surplus_rows"]
    return (
        compute_digests(source, True)
        .union(compute_digests(serving, False))
        .groupBy("dt", *keys)
        .agg(
            F.count_if(F.col("is_source")).alias("source_rows"),
            F.count_if(~F.col("is_source")).alias("serving_rows"),
            F.greatest(*[F.min(part) != F.max(part) for part in digest_columns]).alias(
                "rows_differ"
            ),
        )
        .groupBy("dt")
        .agg(
            F.sum("source_rows").alias("source_rows"),
            F.sum("serving_rows").alias("serving_rows"),
            F.count_if(~in_serving).alias("missing_keys"),
            F.count_if(~in_source).alias("extra_keys"),
            F.count_if(in_source & in_serving & F.col("rows_differ")).alias(
                "changed_keys"
            ),
            (F.sum("serving_rows") - F.count_if(in_serving)).alias("surplus_rows"),
        )
        .withColumn("in_sync", F.greatest(*drift_columns) == 0)
    )


def staging_preview(
    bronze: Table, silver: Table, dataset: DatasetSpec = GAMES_DATASET
) -> DataFrame:
    """Dry-run staging and count added, removed and changed rows per partition it would overwrite.

    Partitions are overwritten in full, so an incomplete refetch silently removes games. Lineage
    columns are not compared.
    """
    compared_columns = ["dt", *dataset.record_columns]
    staged = staged_rows(bronze.read(), dataset).select(*compared_columns)
    existing = silver.read(bronze.partitions()).select(*compared_columns)
    column_renames = {
        "serving_rows": "stored_rows",
        "source_rows": "staged_rows",
        "missing_keys": "added_rows",
        "extra_keys": "removed_rows",
        "changed_keys": "changed_rows",
    }
    return (
        serving_drift(
            staged, existing, [dataset.column_of(key) for key in dataset.keys]
        )
        .withColumnsRenamed(column_renames)
        .where(F.col("staged_rows") > 0)
        .select("dt", *column_renames.values())
    )
