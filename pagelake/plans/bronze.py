"""Ingest landed files into the bronze table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.functions.landing_names import page_number
from pagelake.operators.lineage import with_lineage
from pagelake.operators.partitions import (
    collect_partition_summary,
    repartition_for_write,
)
from pagelake.operators.skew import join_summary
from pagelake.schemas import BRONZE_SCHEMA
from pagelake.sources.landing import LandingFolder
from pagelake.sources.table import WritableTable

log = logging.getLogger(__name__)

_FOLDER_KEYS = ["source", "dt"]


@dataclass(frozen=True)
class IngestReport:
    """The table's row count for each accepted day, and one unnumbered file for each rejected day."""

    rows: dict[str, int]
    refused: dict[str, str]


def ingest(
    folder: LandingFolder,
    bronze: WritableTable,
    days: Sequence[str] | None = None,
    *,
    run_id: str,
    at: datetime | None = None,
    held_back: DataFrame | None = None,
) -> IngestReport:
    """Load the files for the given days, or for all days, as one row per file.

    Each day that yields rows overwrites its partition. If any file has no page number, its entire
    day is rejected, since something other than a fetch has written to that folder.

    Args:
        at: The ingestion timestamp to record. Defaults to the current time.
        held_back: (`source`, `dt`) pairs whose files are skipped and existing rows preserved.
    """
    with folder.tuned_for_pages():
        files = folder.day_files(days)
        if held_back is not None:
            files = join_summary(files, held_back, _FOLDER_KEYS, "left_anti")

        unnumbered_by_day = _find_unnumbered_file_by_day(files)
        rejected_days = {
            day: name for day, name in unnumbered_by_day.items() if name is not None
        }
        accepted_days = [
            day for day in days or unnumbered_by_day if day not in rejected_days
        ]
        rows = with_lineage(
            files.where(~F.col("dt").isin(list(rejected_days))), run_id, at
        )
        if held_back is not None:
            bronze.create(BRONZE_SCHEMA)
            preserved_rows = join_summary(
                bronze.read(accepted_days), held_back, _FOLDER_KEYS, "left_semi"
            )
            rows = rows.unionByName(preserved_rows)
        bronze.overwrite(repartition_for_write(rows, len(accepted_days)))

    report = IngestReport(bronze.counts(accepted_days), rejected_days)
    for day, name in rejected_days.items():
        log.warning("Refused day %s: %s has no page number", day, name)
    log.info("Ingested into %s: %s", bronze.name, report.rows)
    return report


def _find_unnumbered_file_by_day(files: DataFrame) -> dict[str, str | None]:
    """Map each day to its first file with no page number, or None, without opening any files."""
    name = F.col("object_name")
    first_unnumbered = F.min(F.when(page_number(name).isNull(), name))
    return dict(collect_partition_summary(files.groupBy("dt").agg(first_unnumbered)))
