"""SCD Type 2 history of each game's title, companies and list price."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagelake.functions.days import calendar_date
from pagelake.operators.partitions import repartition_for_write, list_partitions
from pagelake.operators.snapshots import get_valid_snapshots
from pagelake.schemas import DATE, INT, LONG, TEXT, columns
from pagelake.session import create_literal_df
from pagelake.sources.parquet import ParquetTable
from pagelake.sources.table import Table

TRACKED_COLUMNS = ["game_title", "developer", "publisher", "initialprice"]

_OPEN_PARTITION = "open"
_HISTORY_SCHEMA = columns(
    appid=LONG,
    version=INT,
    **dict.fromkeys(TRACKED_COLUMNS, TEXT),
    valid_from=DATE,
    valid_to=DATE,
    days_seen=LONG,
    last_seen=DATE,
    closed_on=TEXT,
)


class VersionHistory:
    """A slowly changing dimension of games, partitioned by the day a version was superseded.

    Adding a day reads and rewrites only the open versions, regardless of the history's size.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = ParquetTable(spark, path, partition_column="closed_on")

    def read(self) -> DataFrame:
        """Return all versions. `valid_to` is exclusive, and null for a game's current version."""
        return self._table.read().drop("last_seen", "closed_on")

    def update(self, silver: Table, days: Sequence[str]) -> None:
        """Apply newly written silver partitions to the history.

        Days after the last processed day are appended with `extend`. A backfilled or rewritten day
        can split, merge or close versions, so the history is rolled back to just before the
        earliest such day and rebuilt from there. Versions closed before that day are unchanged.
        """
        self._table.create(_HISTORY_SCHEMA)
        days_df = create_literal_df(silver.spark, zip(days), columns(dt=TEXT))
        high_watermark = (
            self._table.read([_OPEN_PARTITION]).agg(F.max("last_seen")).scalar()
        )
        first_day = days_df.agg(F.min(calendar_date(F.col("dt"))).alias("day"))
        start_dt, is_backfill = first_day.select(
            F.expr("string(day)"), F.col("day") <= high_watermark
        ).first()
        # `open` sorts after every date, so the open partition is included.
        affected_partitions = [
            name for name in self._table.partitions() if start_dt and name >= start_dt
        ]
        if not is_backfill and affected_partitions in ([], [_OPEN_PARTITION]):
            self.extend(silver.read(days))
            return

        replay_days = [day for day in silver.partitions() if day >= start_dt]
        version_columns = ["appid", "version", *TRACKED_COLUMNS, "valid_from"]
        active_versions = (
            self._table.read(affected_partitions)
            .where(F.col("valid_from") < start_dt)
            .select(*version_columns)
        )
        prior_snapshots = get_valid_snapshots(
            silver.read().where(F.col("dt") < start_dt)
        ).select("appid", "day")
        baseline_versions = (
            active_versions.distinct()
            .join(prior_snapshots, "appid")
            .where(F.col("day") >= F.col("valid_from"))
            .groupBy(*version_columns)
            .agg(F.max("day").alias("last_seen"), F.count("*").alias("days_seen"))
        )
        versions = _merge_spans(
            baseline_versions.unionByName(_to_daily_spans(silver.read(replay_days)))
        )
        partitions = sorted({*affected_partitions, *replay_days})
        self._table.replace(
            repartition_for_write(versions, len(partitions), "closed_on"), partitions
        )

    def extend(self, silver: DataFrame) -> None:
        """Merge one or more daily snapshots, closing and opening versions where values change.

        Rows dated on or before their game's `last_seen` day are ignored, which makes the merge
        idempotent.
        """
        self._table.create(_HISTORY_SCHEMA)
        days = list_partitions(silver.where(F.col("dt") != _OPEN_PARTITION))
        open_versions = self._table.read([_OPEN_PARTITION])
        spans = open_versions.unionByName(
            _to_daily_spans(silver), allowMissingColumns=True
        )
        # Preserve versions that earlier merges closed on these days, as their partitions are overwritten.
        versions = _merge_spans(spans).unionByName(self._table.read(days))
        self._table.overwrite(
            repartition_for_write(versions, len(days) + 1, "closed_on")
        )


def _to_daily_spans(silver: DataFrame) -> DataFrame:
    """Convert each valid snapshot row to a one-day span with no version assigned."""
    return get_valid_snapshots(silver).select(
        "appid",
        F.lit(None).cast(INT).alias("version"),
        *TRACKED_COLUMNS,
        F.col("day").alias("valid_from"),
        F.col("day").alias("last_seen"),
        F.lit(1).alias("days_seen"),
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each game's open version, if any, and new spans where tracked values are unchanged."""
    game_window = Window.partitionBy("appid")
    ordered_window = game_window.orderBy("valid_from")
    is_stored = F.col("version").isNotNull()
    high_watermark = F.max(F.when(is_stored, F.col("last_seen"))).over(game_window)
    tracked_values = F.struct(*TRACKED_COLUMNS)
    is_new_version = ~tracked_values.eqNullSafe(
        F.lag(tracked_values).over(ordered_window)
    )
    valid_to = F.lead("valid_from").over(ordered_window)
    return (
        spans.withColumn("is_known", F.col("last_seen") <= high_watermark)
        .where(is_stored | ~F.col("is_known").eqNullSafe(True))
        .withColumn("step", F.coalesce("version", is_new_version.cast("int")))
        .withColumn("version", F.sum("step").over(ordered_window).cast("int"))
        .groupBy("appid", "version", *TRACKED_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("days_seen").alias("days_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("valid_to", valid_to)
        .withColumn(
            "closed_on",
            F.coalesce(F.col("valid_to").cast("string"), F.lit(_OPEN_PARTITION)),
        )
    )
