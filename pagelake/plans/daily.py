"""Orchestrate the end-to-end daily load."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from pagelake.operators.pagination import find_incomplete_fetches
from pagelake.plans.bronze import IngestReport, ingest
from pagelake.plans.land import LandingReport, land
from pagelake.plans.replicate import ReplicationReport, replicate
from pagelake.plans.silver import stage
from pagelake.session import materialize
from pagelake.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """The results of each load stage and the number of incomplete fetches held back."""

    held_back: int
    bronze: IngestReport
    silver: dict[str, int]
    serving: ReplicationReport
    landing: LandingReport | None = None


def run_daily_load(
    responses: DataFrame, lake: Lake, *, run_id: str, at: datetime | None = None
) -> LoadReport:
    """Land the responses, then load their days into the bronze, silver and serving tables."""
    landing_report = land(responses, lake.landing, lake.runs)
    return replace(
        catch_up(lake, landing_report.days, run_id=run_id, at=at),
        landing=landing_report,
    )


def catch_up(
    lake: Lake,
    days: Sequence[str] | None = None,
    *,
    run_id: str,
    at: datetime | None = None,
) -> LoadReport:
    """Ingest and stage the given days, or all days, and bring the serving table up to date.

    Every stage is idempotent, so this also resumes a load that was interrupted at any point.

    A source is held back for any day whose latest fetch is incomplete, since serving a partial
    listing would make the missing games appear deleted. The lake's runs table identifies those fetches.
    """
    incomplete_fetches, held_back_count = None, 0
    if lake.runs.exists():
        incomplete_fetches = materialize(
            find_incomplete_fetches(lake.runs.read(days)).select("source", "dt")
        )
        held_back_count = incomplete_fetches.count()
    if held_back_count:
        log.warning(
            "Holding back %d unfinished fetches; see %s",
            held_back_count,
            lake.runs.name,
        )

    ingest_report = ingest(
        lake.landing,
        lake.bronze,
        days,
        run_id=run_id,
        at=at,
        held_back=incomplete_fetches,
    )
    silver_counts = stage(lake.bronze, lake.silver, days)
    replication_report = replicate(lake.silver, lake.serving, lake.checkpoints)
    return LoadReport(held_back_count, ingest_report, silver_counts, replication_report)
