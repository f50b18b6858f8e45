"""Incrementally refresh the data marts derived from the silver table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pagelake import filesystem
from pagelake.analytics.current import refresh_current
from pagelake.analytics.facts import build_typed_facts
from pagelake.analytics.sketches import build_daily_sketches
from pagelake.analytics.versions import VersionHistory
from pagelake.plans.replicate import ReloadPlan, plan_reload
from pagelake.session import run_concurrently
from pagelake.sources.checkpoint_log import CheckpointLog
from pagelake.sources.merging import KeyedTable
from pagelake.sources.parquet import ParquetTable
from pagelake.sources.table import TrackedTable

log = logging.getLogger(__name__)


class Marts:
    """The derived tables under one root: typed facts, sketches, current state and version history.

    `buckets` is the bucket count of the current-state table, and applies only when it is created.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.root = root = filesystem.qualify_path(spark, root)
        self.facts = ParquetTable(spark, f"{root}/game_facts")
        self.sketches = ParquetTable(spark, f"{root}/daily_sketches")
        self.current = KeyedTable(spark, f"{root}/current_catalog", ["appid"], buckets)
        self.versions = VersionHistory(spark, f"{root}/version_history")

    def refresh(self, silver: TrackedTable, checkpoints: CheckpointLog) -> ReloadPlan:
        """Process the partitions written since the last refresh, and return the reload plan.

        The marts are checkpointed in the same way as a serving replica, so a failed refresh is
        safe to retry.
        """
        plan = plan_reload(silver, checkpoints.last_snapshot_id(silver.name, self.root))
        if plan.action in ("full", "incremental"):
            self._take_in(silver, plan.partitions)
            if plan.action == "full":
                # Commits do not list the null `dt` partition, so only a full refresh loads it.
                self.facts.overwrite(
                    build_typed_facts(silver.read().where("dt IS NULL"))
                )
            checkpoints.record(silver.name, self.root, plan.snapshot_id)
        log.info("Refreshed %s from %s: %s", self.root, silver.name, plan)
        return plan

    def _take_in(self, silver: TrackedTable, days: Sequence[str]) -> None:
        df = silver.read(days)
        run_concurrently(
            silver.spark,
            lambda: self.facts.replace(build_typed_facts(df), days),
            lambda: self.sketches.replace(build_daily_sketches(df), days),
            lambda: refresh_current(self.current, silver, days),
            lambda: self.versions.update(silver, days),
        )
