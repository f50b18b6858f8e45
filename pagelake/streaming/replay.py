"""Replay a stored table as a stream to test streaming jobs on real data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake import filesystem
from pagelake.session import new_scratch_path

NUM_DELIVERIES = 3


def assign_delivery_by_hash(*columns: str) -> Column:
    """Assign rows to deliveries by hashing `columns`, independently of event order."""
    return F.pmod(F.xxhash64(*columns), F.lit(NUM_DELIVERIES))


def assign_delivery_round_robin() -> Column:
    """Assign rows to deliveries round-robin, so duplicates can arrive in different deliveries."""
    return F.monotonically_increasing_id() % NUM_DELIVERIES


def assign_delivery_by_range(column: str, sorted_values: list[str]) -> Column:
    """Assign rows to deliveries by splitting `sorted_values` into ordered ranges of similar size."""
    lower_bounds = [
        sorted_values[len(sorted_values) * i // NUM_DELIVERIES]
        for i in range(NUM_DELIVERIES)
        if sorted_values
    ]
    return sum(
        (F.when(F.col(column) >= bound, 1).otherwise(0) for bound in lower_bounds[1:]),
        F.lit(0),
    )


class TableReplay:
    """Replays a table's rows unchanged as a file stream, split into numbered deliveries."""

    def __init__(self, rows: DataFrame, delivery_expr: Column):
        self._spark = rows.sparkSession
        replay_dir = new_scratch_path(self._spark, "replay")
        self._waiting = f"{replay_dir}/waiting"
        self._inbox = f"{replay_dir}/inbox"
        rows.withColumn("delivery", delivery_expr).write.parquet(
            self._waiting, partitionBy="delivery"
        )

        filesystem.create_directory(self._spark, self._inbox)
        reader = filesystem.create_stream_reader(self._spark).schema(rows.schema)
        self.stream = reader.parquet(self._inbox, recursiveFileLookup=True)

    def deliver(self, delivery_id: int) -> None:
        """Move a delivery's files, if any, into the stream's input directory."""
        pending_path = f"{self._waiting}/delivery={delivery_id}"
        if filesystem.exists(self._spark, pending_path):
            filesystem.commit_path(
                self._spark, pending_path, f"{self._inbox}/{delivery_id}"
            )
