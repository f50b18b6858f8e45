"""Helpers for configuring and running streaming jobs.

Each job in this package is a function that returns a configured `DataStreamWriter`. The caller
chooses the trigger: `run_available_now` for a scheduled catch-up, `follow` to run indefinitely.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def for_each_batch(
    stream: DataFrame,
    checkpoint_location: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a `foreachBatch` writer that checkpoints to a shared directory.

    Processing is at-least-once: `process_batch` may receive the same batch again.
    """
    return stream.writeStream.option(
        "checkpointLocation", checkpoint_location
    ).foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a stream from its checkpoint, process all available data, and stop."""
    _run_until_terminated(writer.trigger(availableNow=True))


def follow(writer: DataStreamWriter, interval: str) -> None:
    """Run a stream until stopped, triggering a batch every `interval`, such as `"1 minute"`."""
    _run_until_terminated(writer.trigger(processingTime=interval))


def _run_until_terminated(writer: DataStreamWriter) -> None:
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
