"""Add source and ingestion metadata to landed files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.functions.days import run_timestamp, utc_date
from pagelake.functions.landing_names import required_page_number
from pagelake.schemas import BRONZE_SCHEMA


def with_lineage(
    files: DataFrame, run_id: str, ingestion_time: datetime | None = None
) -> DataFrame:
    """Convert files (`object_name`, `payload`, `source`, `dt`) to bronze rows with lineage columns.

    All rows share one ingestion timestamp. A file without a page number fails the query, so
    callers that need to continue must filter out such files first.
    """
    ingested_at = run_timestamp(ingestion_time)
    return files.withColumns(
        {
            "ingestion_timestamp": ingested_at,
            "ingestion_date": utc_date(ingested_at),
            "run_id": F.lit(run_id),
            "page": required_page_number(F.col("object_name")),
            "source_file": F.col("object_name"),
        }
    ).select(*BRONZE_SCHEMA.names)
