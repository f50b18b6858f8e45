"""Add fields already present in the raw pages to the silver table and its serving replica."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql.types import StructType

from pagelake.plans.replicate import ReplicationReport, replicate
from pagelake.plans.silver import stage
from pagelake.schemas import GAMES_DATASET, DatasetSpec
from pagelake.sources.catalog import CatalogTable
from pagelake.sources.checkpoint_log import CheckpointLog
from pagelake.sources.parquet import TrackedParquetTable
from pagelake.sources.table import Table, WritableTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MigrationReport:
    """The columns added to silver, its row count per backfilled day, and the replication report."""

    added: list[str]
    rows: dict[str, int]
    serving: ReplicationReport


def migrate(
    bronze: Table,
    silver: TrackedParquetTable | CatalogTable,
    serving: WritableTable,
    checkpoints: CheckpointLog,
    fields: StructType,
    dataset: DatasetSpec = GAMES_DATASET,
) -> MigrationReport:
    """Append `fields` to the silver and serving schemas and backfill the days present in bronze.

    Other days are not rewritten and return null for the new columns. Later loads populate them too,
    since staging follows the table schema. To recover from an interrupted migration, rerun it.
    """
    # Alter the replica first so that replication never finds it missing columns from its source.
    serving.add_columns(fields)
    added_columns = silver.add_columns(fields)
    row_counts = stage(bronze, silver, dataset=dataset)
    report = MigrationReport(
        added_columns, row_counts, replicate(silver, serving, checkpoints)
    )
    log.info("Migrated %s and %s: %s", silver.name, serving.name, report)
    return report
