"""Stage bronze pages into the silver table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pagelake.operators.partitions import repartition_for_write
from pagelake.operators.records import staged_rows
from pagelake.schemas import GAMES_DATASET, DatasetSpec
from pagelake.sources.catalog import CatalogTable
from pagelake.sources.parquet import ParquetTable
from pagelake.sources.table import Table

log = logging.getLogger(__name__)


def stage(
    bronze: Table,
    silver: ParquetTable | CatalogTable,
    days: Sequence[str] | None = None,
    *,
    dataset: DatasetSpec = GAMES_DATASET,
    strict: bool = False,
) -> dict[str, int]:
    """Stage the given days (all by default) and return the silver row count for each.

    Each day is a full snapshot, so its partition is overwritten entirely. If a day's pages contain
    no records, its partition is left unchanged so that a bad fetch cannot erase good data. Columns
    added to the table are populated from the record fields of the same name.

    Args:
        dataset: The specification of the records in the pages.
        strict: Fail without writing anything on a malformed page instead of skipping it.
    """
    days = bronze.partitions() if days is None else days
    dataset = dataset.widened_to(silver.schema) if silver.exists() else dataset
    staged_df = staged_rows(bronze.read(days), dataset, strict)
    silver.overwrite(repartition_for_write(staged_df, len(days)))

    row_counts = silver.counts(days)
    log.info("Staged into %s: %s", silver.name, row_counts)
    return row_counts
