"""Maintain the current-state table, which holds the latest row for each game."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagelake.operators.latest import get_latest_per_key
from pagelake.operators.snapshots import get_latest_snapshots
from pagelake.session import materialize
from pagelake.sources.merging import KeyedTable
from pagelake.sources.table import Table


def merge_into_current(table: KeyedTable, staged: DataFrame, merge_id: str) -> None:
    """Upsert staged rows into a table keyed by `appid`, creating it if it does not exist.

    A stored row is replaced only by a later day, or a later ingestion of the same day, so a late
    backfill cannot overwrite newer data. Each row records the `merge_id` that last changed it.
    """
    audit_columns = {"action": F.lit("inserted"), "merge_id": F.lit(merge_id)}
    table.merge(
        get_latest_snapshots(staged).drop("day").withColumns(audit_columns),
        _filter_newer_rows,
    )


def refresh_current(table: KeyedTable, silver: Table, days: Sequence[str]) -> None:
    """Sync a table keyed by `appid` with the latest silver rows after `days` were rewritten.

    Other partitions are read only if a game's latest row was deleted, to find its previous row.
    """
    table.create(silver.schema)
    columns = table.read().columns
    incoming = materialize(get_latest_snapshots(silver.read(days)).select(*columns))
    stored = table.read().select("appid", F.col("dt").alias("stored_dt"))
    was_rewritten = F.col("stored_dt").isin(list(days))
    dt = F.col("dt")
    joined = incoming.join(stored, "appid", "full")
    upserts = joined.where(F.isnull("stored_dt") | (dt >= F.col("stored_dt"))).select(
        *columns
    )
    stale_keys = joined.where(
        was_rewritten & (dt.isNull() | (dt < F.col("stored_dt")))
    ).select("appid")
    stale_keys = materialize(stale_keys)
    if not stale_keys.isEmpty():
        fallback_rows = get_latest_snapshots(
            silver.read().join(stale_keys, "appid", "left_semi")
        )
        upserts = upserts.unionByName(fallback_rows.select(*columns))
    table.merge(upserts, removed=stale_keys)


def get_merge_actions(table: KeyedTable, merge_id: str) -> DataFrame:
    """Return all rows with their `action` in the last merge: `inserted`, `updated` or `kept`."""
    action = F.when(F.col("merge_id") == merge_id, F.col("action")).otherwise("kept")
    return table.read().withColumn("action", action).drop("merge_id")


def _filter_newer_rows(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    is_stored = F.col("is_stored")
    combined = stored.withColumn("is_stored", F.lit(True)).unionByName(
        candidates.withColumn("is_stored", F.lit(False))
    )
    is_update = ~is_stored & F.bool_or(is_stored).over(Window.partitionBy("appid"))
    labelled = combined.withColumn(
        "action", F.when(is_update, "updated").otherwise(F.col("action"))
    )
    latest = get_latest_per_key(
        labelled, ["appid"], ["dt", "ingestion_timestamp", "is_stored"]
    )
    return latest.where(~is_stored).drop("is_stored")
