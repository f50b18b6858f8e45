"""Streaming ingestion, staging and replication, as three separate jobs or one end-to-end job."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pagelake.functions.landing_names import page_number
from pagelake.operators.changes import (
    CommitHistory,
    get_added_files,
    get_commit_entries,
)
from pagelake.operators.latest import get_latest_per_key
from pagelake.operators.lineage import with_lineage
from pagelake.operators.partitions import list_partitions
from pagelake.operators.records import RECORD_PRECEDENCE, build_silver_candidates
from pagelake.plans.replicate import copy_partitions, replicate
from pagelake.schemas import (
    BRONZE_SCHEMA,
    GAMES_DATASET,
    INT,
    LONG,
    TEXT,
    DatasetSpec,
    extend_schema,
)
from pagelake.session import frozen
from pagelake.sources.checkpoint_log import CheckpointLog
from pagelake.sources.merging import keep_latest_rule, merge
from pagelake.sources.parquet import StreamingSinkTable, TrackedParquetTable
from pagelake.sources.table import TrackedTable, WritableTable
from pagelake.streaming.runner import for_each_batch


class StreamingSilverTable(TrackedTable):
    """A silver table that upserts micro-batches of pages and records each change as a commit.

    Precedence columns are stored with each row but excluded from reads. Late and duplicate records
    are resolved against the stored row, so no watermark is needed and no late data is dropped.
    """

    def __init__(
        self, spark: SparkSession, path: str, dataset: DatasetSpec = GAMES_DATASET
    ):
        self._table = TrackedParquetTable(spark, path)
        self._dataset = dataset
        self.log = self._table.log
        super().__init__(spark, self._table.name)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        precedence_fields = {
            "page": INT,
            "source_file": TEXT,
            "position": INT,
            "earliness": LONG,
        }
        self._table.create(extend_schema(self._dataset.staged, **precedence_fields))

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        return self._table.read(partitions).select(*self._dataset.staged.names)

    def history(self) -> CommitHistory:
        """Return the table's commits and the partitions they wrote."""
        return self._table.history()

    def upsert(self, pages: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, rewriting only partitions with inserted or updated records."""
        merge_key = self._dataset.staged_key
        latest_records = get_latest_per_key(
            build_silver_candidates(pages, self._dataset), merge_key, RECORD_PRECEDENCE
        )
        # A duplicate record in a later batch is a no-op. A retried batch does write again, since
        # its first attempt may have failed before committing.
        merge_rule = keep_latest_rule(merge_key, [*RECORD_PRECEDENCE, "earliness"])
        merge(
            self._table,
            latest_records.withColumn("earliness", F.lit(-batch_id).cast(LONG)),
            merge_key,
            merge_rule,
        )


def ingest_files(
    files: DataFrame,
    bronze: StreamingSinkTable,
    quarantine: StreamingSinkTable,
    checkpoint_location: str,
    run_id: str,
) -> DataStreamWriter:
    """Append each file of a `LandingFolder.day_file_stream` to the bronze table exactly once.

    A stream cannot roll back files already loaded into a partition, so a file without a page
    number is quarantined instead of failing the job.
    """
    bronze.create(BRONZE_SCHEMA)
    quarantine.create(files.schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        _ingest_batch(batch, batch_id, bronze, quarantine, run_id)

    return for_each_batch(files, checkpoint_location, process_batch)


def stage_pages(
    pages: DataFrame, silver: StreamingSilverTable, checkpoint_location: str
) -> DataStreamWriter:
    """Upsert records from a stream of bronze pages into their silver partitions."""
    silver.create()
    return for_each_batch(pages, checkpoint_location, silver.upsert)


def replicate_commits(
    commits: DataFrame,
    source: TrackedTable,
    target: WritableTable,
    checkpoint_location: str,
) -> DataStreamWriter:
    """Reload the partitions that each incoming source commit added files to.

    A reload always reads the source's current rows, so out-of-order and duplicate commits are safe.
    """
    partition_column = source.partition_column

    def reload_partitions(batch: DataFrame, _batch_id: int) -> None:
        added_files = get_added_files(
            get_commit_entries(source.history().entries, batch), partition_column
        )
        copy_partitions(source, target, list_partitions(added_files, partition_column))

    return for_each_batch(
        commits.where(F.col("table_name") == source.name),
        checkpoint_location,
        reload_partitions,
    )


def load_files_to_serving(
    files: DataFrame,
    bronze: StreamingSinkTable,
    quarantine: StreamingSinkTable,
    silver: StreamingSilverTable,
    serving: WritableTable,
    replication_checkpoints: CheckpointLog,
    checkpoint_location: str,
    *,
    run_id: str,
    at: datetime | None = None,
) -> DataStreamWriter:
    """Load each micro-batch of landing files through bronze and silver into the serving table.

    Staging reads the ingested bronze pages, and replication is driven by silver's commits. Stages
    run sequentially, so none reads a partition while another overwrites it. Each is safe to retry.
    """
    bronze.create(BRONZE_SCHEMA)
    quarantine.create(files.schema)
    silver.create()
    serving.create(silver.read([]).schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        partitions = _ingest_batch(batch, batch_id, bronze, quarantine, run_id, at)
        if not partitions:
            return
        silver.upsert(
            bronze.read(partitions).where(F.col("batch_id") == batch_id), batch_id
        )
        if not silver.history().commits.isEmpty():
            replicate(silver, serving, replication_checkpoints)

    return for_each_batch(files, checkpoint_location, process_batch)


def _ingest_batch(
    files: DataFrame,
    batch_id: int,
    bronze: StreamingSinkTable,
    quarantine: StreamingSinkTable,
    run_id: str,
    at: datetime | None = None,
) -> list[str]:
    """Ingest one micro-batch of files and return the bronze partitions written."""
    has_page_number = page_number(F.col("object_name")).isNotNull()
    with frozen(files) as batch:
        if batch.isEmpty():
            return []
        quarantine.append_batch(batch.where(~has_page_number), batch_id)
        pages = with_lineage(batch.where(has_page_number), run_id, at)
        return bronze.append_batch(pages, batch_id).partitions
