"""Streaming monitors for fetching and replication.

An optional `watermark_delay`, such as `"3 days"`, evicts state and drops rows older than the
watermark. Without it, late rows are never dropped and state is retained indefinitely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pagelake.functions.days import utc_date, whole_seconds_between
from pagelake.operators.pagination import (
    ATTEMPT_KEYS,
    MIN_ERROR_STATUS,
    RUN_KEYS,
    THROTTLED_STATUS,
    classify_attempts,
    compute_run_status,
)
from pagelake.operators.partitions import repartition_for_write
from pagelake.session import cached, materialize
from pagelake.sources.merging import keep_latest_rule, merge
from pagelake.sources.parquet import ParquetTable, StreamingSinkTable
from pagelake.streaming.runner import for_each_batch


def track_runs(
    responses: DataFrame,
    status_table: ParquetTable,
    checkpoint_root: str,
    compact_every: int = 32,
) -> DataStreamWriter:
    """Maintain a table of each fetch run's status: `complete`, `failed` or `waiting`.

    Attempts are stored without payloads and used to recompute the runs affected by each batch.
    This tolerates out-of-order and duplicate responses, and no run has to fit in one task. Every
    `compact_every` batches, the current batch's partitions are deduplicated and compacted, so a
    batch does not have to read a small file from every earlier batch.
    """
    classified_attempts = classify_attempts(responses)
    attempts_table = ParquetTable(status_table.spark, f"{checkpoint_root}/attempts")
    attempts_table.create(classified_attempts.schema)
    status_table.create(compute_run_status(attempts_table.read([])).schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            partitions = attempts_table.append(batch).partitions
            affected_runs = materialize(batch.select(*RUN_KEYS).distinct())
        if (batch_id + 1) % compact_every == 0:
            attempts_table.overwrite(
                repartition_for_write(attempts_table.read(partitions).distinct())
            )
        merge(
            status_table,
            compute_run_status(
                attempts_table.read(partitions).join(
                    affected_runs, RUN_KEYS, "left_semi"
                )
            ),
            RUN_KEYS,
        )

    return for_each_batch(
        classified_attempts, f"{checkpoint_root}/stream", process_batch
    )


def track_fetch_health(
    responses: DataFrame,
    health_table: ParquetTable,
    checkpoint_location: str,
    watermark_delay: str | None = None,
) -> DataStreamWriter:
    """Maintain counts of attempts, retries, timeouts, throttling and errors per ten-minute window.

    Each updated window is upserted into the partition for its UTC date.
    """
    status = F.col("http_status")
    is_error = (status >= MIN_ERROR_STATUS) & (status != THROTTLED_STATUS)
    window_metrics = (
        _with_optional_watermark(responses, "fetched_at", watermark_delay)
        .select(
            *ATTEMPT_KEYS,
            "fetched_at",
            status,
            F.octet_length("payload").alias("payload_bytes"),
        )
        .dropDuplicates([*ATTEMPT_KEYS, "fetched_at"])
        .groupBy(F.window("fetched_at", "10 minutes"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            F.count_if(status.isNull()).alias("timeouts"),
            F.count_if(status == THROTTLED_STATUS).alias("throttled"),
            F.count_if(is_error).alias("errors"),
            F.coalesce(F.sum("payload_bytes"), F.lit(0)).alias("payload_bytes"),
        )
        .select(F.col("window.start").alias("window_start"), "*")
        .drop("window")
        .withColumn(
            health_table.partition_column,
            utc_date(F.col("window_start")).cast("string"),
        )
    )
    health_table.create(window_metrics.schema)
    merge_key = ["window_start"]
    merge_rule = keep_latest_rule(merge_key, ["attempts"])
    writer = for_each_batch(
        window_metrics,
        checkpoint_location,
        lambda batch, _: merge(health_table, batch, merge_key, merge_rule),
    )
    return writer.outputMode("update")


def track_replication_delay(
    commits: DataFrame,
    replication_checkpoints: DataFrame,
    delays_table: StreamingSinkTable,
    checkpoint_location: str,
    watermark_delay: str | None = None,
) -> DataStreamWriter:
    """Append a row whenever a replication checkpoint confirms a commit within an hour.

    Either side of the join may arrive first. Output is partitioned by the commit's UTC month.
    """
    committed_at = F.col("committed_at")
    replicated_at = F.col("last_replicated_at")
    confirmations = (
        _with_optional_watermark(
            replication_checkpoints, "last_replicated_at", watermark_delay
        )
        .select(
            "table_name", F.col("last_snapshot_id").alias("snapshot_id"), replicated_at
        )
        .dropna()
        .dropDuplicates()
    )
    delays = (
        _with_optional_watermark(commits, "committed_at", watermark_delay)
        .join(confirmations, ["table_name", "snapshot_id"])
        .where(replicated_at >= committed_at)
        .where(replicated_at <= committed_at + F.expr("INTERVAL 1 HOUR"))
        .select(
            "snapshot_id",
            replicated_at,
            "table_name",
            committed_at,
            whole_seconds_between(committed_at, replicated_at).alias("delay_seconds"),
            F.date_format(utc_date(committed_at), "yyyy-MM").alias(
                delays_table.partition_column
            ),
        )
    )
    delays_table.create(delays.schema)
    return for_each_batch(delays, checkpoint_location, delays_table.append_batch)


def _with_optional_watermark(
    stream: DataFrame, event_time: str, watermark_delay: str | None
) -> DataFrame:
    return (
        stream
        if watermark_delay is None
        else stream.withWatermark(event_time, watermark_delay)
    )
