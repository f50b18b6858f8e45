"""Reconcile a serving replica by checksum to fix drift that the commit history cannot reveal."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import functions as F

from pagelake.functions.digests import row_digest
from pagelake.operators.partitions import collect_partition_summary
from pagelake.plans.replicate import copy_partitions
from pagelake.session import run_concurrently
from pagelake.sources.table import Table, WritableTable

log = logging.getLogger(__name__)


class PartitionRepair(NamedTuple):
    """Repair result for one partition: `kept`, `added`, `reloaded` or `dropped`."""

    partition: str
    action: str
    rows_before: int
    rows_after: int


class _Checksum(NamedTuple):
    rows: int = 0
    sums: tuple = ()


def repair(source: Table, target: WritableTable) -> list[PartitionRepair]:
    """Reconcile the target with the source, rewriting only the partitions that differ.

    Partitions are compared by row count and the sum of their 128-bit row digests. The sums are
    order-independent but sensitive to duplicates, and need one scan per table and no row shuffle.
    """
    columns = source.read().columns
    source_checksums, target_checksums = run_concurrently(
        source.spark,
        lambda: _compute_partition_checksums(source, columns),
        lambda: _compute_partition_checksums(target, columns),
    )
    actions = {
        partition: _choose_repair_action(
            source_checksums.get(partition), target_checksums.get(partition)
        )
        for partition in sorted({*source_checksums, *target_checksums})
    }
    mismatched_partitions = [
        partition for partition, action in actions.items() if action != "kept"
    ]
    copy_partitions(source, target, mismatched_partitions)

    log.info(
        "Repaired %d of %d partitions of %s",
        len(mismatched_partitions),
        len(actions),
        target.name,
    )
    return [
        PartitionRepair(
            partition,
            actions[partition],
            target_checksums.get(partition, _Checksum()).rows,
            rows_after,
        )
        for partition, rows_after in target.counts(list(actions)).items()
    ]


def _compute_partition_checksums(
    table: Table, columns: list[str]
) -> dict[str, _Checksum]:
    partition_col = F.col(table.partition_column)
    sum_exprs = [
        F.sum(digest_half.cast("decimal(28, 0)")) for digest_half in row_digest(columns)
    ]
    checksums_df = (
        table.read()
        .where(partition_col.isNotNull())
        .groupBy(partition_col)
        .agg(F.count("*"), *sum_exprs)
    )
    checksum_rows = collect_partition_summary(checksums_df)
    return {
        partition: _Checksum(row_count, tuple(digest_sums))
        for partition, row_count, *digest_sums in checksum_rows
    }


def _choose_repair_action(
    source_checksum: _Checksum | None, target_checksum: _Checksum | None
) -> str:
    if source_checksum == target_checksum:
        return "kept"
    if target_checksum is None:
        return "added"
    return "dropped" if source_checksum is None else "reloaded"
