"""Run replication fault-injection drills against an export in a sandbox."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.functions.days import calendar_date
from pagelake.operators.partitions import get_distinct_partitions, repartition_for_write
from pagelake.plans.replicate import replicate
from pagelake.plans.sandbox import TARGET_TABLES, create_sandbox, try_replication
from pagelake.schemas import INT, LONG, TEXT, columns
from pagelake.session import create_literal_df
from pagelake.sources.export import ExportedTable, read_export
from pagelake.sources.parquet import ParquetTable
from pagelake.sources.table import WritableTable, WriteResult


class _InjectedFailure(Exception):
    """Raised by a drill to interrupt a run."""


class _FaultInjectingTable(ParquetTable):
    """A target table that delegates `replace` to a callback supplied by the drill."""

    def __init__(
        self,
        table: ParquetTable,
        load: Callable[[DataFrame, Sequence[str]], WriteResult],
    ):
        super().__init__(table.spark, table.path, table.partition_column, table.name)
        self._load = load

    def replace(self, rows: DataFrame, partitions: Sequence[str]) -> WriteResult:
        return self._load(rows, partitions)


def replicate_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a replication mid-load, fail it again before its checkpoint, then run it to completion.

    Returns daily serving table totals, with the checkpoint after the failures and at the end.
    """
    source = ExportedTable(spark, data_dir, "silver_games")
    lake = create_sandbox(spark, data_dir, *TARGET_TABLES)

    def fail_after_first_day(rows: DataFrame, days: Sequence[str]) -> WriteResult:
        lake.serving.replace(rows, [min(days)])
        raise _InjectedFailure

    def fail_before_checkpoint(rows: DataFrame, days: Sequence[str]) -> WriteResult:
        lake.serving.replace(rows, days)
        raise _InjectedFailure

    def run_replication(target: WritableTable) -> None:
        with suppress(_InjectedFailure):
            try_replication(source, target, lake.checkpoints)

    run_replication(_FaultInjectingTable(lake.serving, fail_after_first_day))
    run_replication(_FaultInjectingTable(lake.serving, fail_before_checkpoint))
    checkpoint_after_failures = lake.checkpoints.last_snapshot_id(
        source.name, lake.serving.name
    )
    run_replication(lake.serving)
    final_checkpoint = lake.checkpoints.last_snapshot_id(source.name, lake.serving.name)

    return (
        lake.serving.read()
        .groupBy("dt")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("appid").alias("games"),
            F.coalesce(F.sum("ccu"), F.lit(0)).alias("ccu_sum"),
            F.lit(checkpoint_after_failures)
            .cast("long")
            .alias("checkpoint_after_stops"),
            F.lit(final_checkpoint).cast("long").alias("checkpoint_final"),
        )
    )


def replicate_commit_during_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the catalog's last day while the first of three replication runs is loading.

    Returns the days each run loaded, with the rows written and the target's final row count.
    """
    lake = create_sandbox(spark, data_dir)
    catalog = read_export(spark, data_dir, "silver_games")
    last_day = get_distinct_partitions(catalog).agg(
        F.max(calendar_date(F.col("dt"))).cast("string")
    )
    is_last_day = F.coalesce(F.col("dt") == F.lit(last_day.first()[0]), F.lit(False))
    lake.silver.overwrite(repartition_for_write(catalog.where(~is_last_day)))
    lake.serving.create(catalog.schema)

    def commit_during_load(rows: DataFrame, days: Sequence[str]) -> WriteResult:
        lake.silver.overwrite(catalog.where(is_last_day))
        return lake.serving.replace(rows, days)

    first_report = replicate(
        lake.silver,
        _FaultInjectingTable(lake.serving, commit_during_load),
        lake.checkpoints,
    )
    if not first_report.rows:
        lake.silver.overwrite(catalog.where(is_last_day))
    later_reports = [
        replicate(lake.silver, lake.serving, lake.checkpoints) for _ in range(2)
    ]

    load_counts = [
        (run_no, day, row_count)
        for run_no, report in enumerate([first_report, *later_reports], start=1)
        for day, row_count in report.rows.items()
    ]
    target_counts = (
        lake.serving.read().groupBy("dt").agg(F.count("*").alias("target_rows"))
    )
    return (
        create_literal_df(
            spark, load_counts, columns(run_no=INT, dt=TEXT, rows_written=LONG)
        )
        .join(target_counts, "dt", "left")
        .select("run_no", "dt", "rows_written", "target_rows")
        .fillna(0)
    )
