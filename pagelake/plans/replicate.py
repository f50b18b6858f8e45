"""Keep a serving copy of any partitioned table current by reloading what has changed."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.operators.changes import (
    ORDER_BY_TIME,
    changed_partitions,
    get_latest_commit,
)
from pagelake.operators.partitions import list_partitions
from pagelake.sources.checkpoint_log import CheckpointLog
from pagelake.sources.table import Table, TrackedTable, WritableTable

log = logging.getLogger(__name__)

_MAX_COPY_ATTEMPTS = 3


class NoCommitsError(RuntimeError):
    """The source has never been written, so there is no commit to replicate up to."""


class RowCountMismatchError(RuntimeError):
    """The target keeps ending up with another number of rows than it was sent."""


@dataclass(frozen=True)
class ReloadPlan:
    """What a copy needs in order to reach the source's commit `snapshot_id`.

    `action` is `up_to_date`, `full`, `incremental`, or `nothing` if new commits added no files.
    """

    action: str
    snapshot_id: int
    partitions: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class ReplicationReport:
    """What a replication did, with the rows it wrote to each partition that it reloaded."""

    action: str
    snapshot_id: int
    rows_written: int
    rows: dict[str, int]


def replicate(
    source: TrackedTable,
    target: WritableTable,
    checkpoints: CheckpointLog,
    *,
    from_snapshot: int | None = None,
    full_load: bool = False,
    order: Sequence[str] = ORDER_BY_TIME,
) -> ReplicationReport:
    """Reload the partitions that changed since the target's checkpoint, then move the checkpoint.

    A run that stops at any point is mended by running it again: reloading is idempotent, and the
    checkpoint is written last. It names the commit that was the latest when the run began, so a
    commit made during the load is left for the next run. Rows of the null partition are never
    copied, and a partition that was only removed from the source stays in the target.

    Args:
        from_snapshot: The commit to start after, in place of the checkpoint.
        full_load: Reload every partition, whatever the start.
        order: What makes one commit later than another.

    Raises:
        NoCommitsError: If the source has no commits.
    """
    if full_load:
        start = None
    elif from_snapshot is not None:
        start = from_snapshot
    else:
        start = checkpoints.last_snapshot_id(source.name, target.name)

    reload = plan_reload(source, start, order)
    rows = copy_partitions(source, target, reload.partitions)
    if reload.partitions:
        checkpoints.record(source.name, target.name, reload.snapshot_id)

    report = ReplicationReport(
        reload.action, reload.snapshot_id, sum(rows.values()), rows
    )
    log.info("Replicated %s to %s: %s", source.name, target.name, report)
    return report


def plan_reload(
    source: TrackedTable, start: int | None, order: Sequence[str] = ORDER_BY_TIME
) -> ReloadPlan:
    """Decide what a copy that holds the source up to commit `start` has to reload.

    With no start, or one that the history no longer knows, that is every partition.
    """
    history = source.history()
    start_is_known = history.commits.where(
        F.col("snapshot_id") == F.lit(start)
    ).exists()
    latest = (
        get_latest_commit(history.commits).select("snapshot_id", start_is_known).first()
    )
    if latest is None:
        raise NoCommitsError(
            f"{source.name} has no commits, so there is nothing to replicate"
        )

    latest_id, known = latest
    if start == latest_id:
        return ReloadPlan("up_to_date", latest_id)
    if not known:
        return ReloadPlan("full", latest_id, source.partitions())
    column = source.partition_column
    changed = list_partitions(changed_partitions(history, start, order, column), column)
    return ReloadPlan("incremental" if changed else "nothing", latest_id, changed)


def get_rows_to_reload(source: TrackedTable, start: int | None) -> DataFrame:
    """The rows that replicating from commit `start` would write."""
    return source.read(plan_reload(source, start).partitions)


def copy_partitions(
    source: Table, target: WritableTable, partitions: Sequence[str]
) -> dict[str, int]:
    """Give the target the source's current rows of some partitions, and count them there.

    A database commits task by task, so a lost executor can leave rows in it twice. The copy is
    made again if the target does not hold just as many rows as were sent.
    """
    if not partitions:
        return {}
    for _ in range(_MAX_COPY_ATTEMPTS):
        sent = target.replace(source.read_for_copying(partitions), partitions).rows
        stored = target.counts(partitions)
        if sum(stored.values()) == sent:
            return stored
        log.warning(
            "%s holds %d rows where %d were sent",
            target.name,
            sum(stored.values()),
            sent,
        )
    raise RowCountMismatchError(
        f"{target.name} does not hold the rows that were sent to it"
    )


def parse_run_parameters(
    from_snapshot: str | None = None, full_load: str | None = None
) -> dict:
    """The arguments of `replicate` from the text that a scheduler passes; blank means not given."""
    start = (from_snapshot or "").strip()
    flag = (full_load or "").strip().lower()
    if flag not in ("", "true", "false"):
        raise ValueError(f"full_load must be true or false, not {full_load!r}")
    return {"from_snapshot": int(start) if start else None, "full_load": flag == "true"}
