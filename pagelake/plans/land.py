"""Write fetched pages to the landing folder as raw files."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.functions.landing_names import format_page_name
from pagelake.operators.latest import get_latest_per_key
from pagelake.operators.pagination import (
    ATTEMPT_KEYS,
    get_accepted_attempts,
    classify_attempts,
    is_successful_response,
    summarize_run_outcomes,
)
from pagelake.session import materialize
from pagelake.sources.landing import LandingFolder
from pagelake.sources.table import WritableTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandingReport:
    """The results of the landing stage.

    Attributes:
        files: The number of files written.
        days: The days that had responses.
        outcomes: The number of runs per outcome.
        runs: One row per run, with its outcome and the pages it landed.
        names: The `object_name` of each file written.
    """

    files: int
    days: list[str]
    outcomes: dict[str, int]
    runs: DataFrame
    names: DataFrame


def land(
    responses: DataFrame, folder: LandingFolder, run_table: WritableTable
) -> LandingReport:
    """Write each run's pages to the landing folder, unchanged, up to the run's stop point.

    Pages from failed runs are kept and nothing is deleted: a rerun writes the same file names. If
    several runs fetched the same page, the latest fetch is used.

    Args:
        responses: All responses for the days to be landed.
        run_table: Receives one row per run for those days, with its outcome and pages landed.
    """
    attempts = materialize(classify_attempts(responses))
    days = run_table.overwrite(summarize_run_outcomes(attempts)).partitions
    runs = run_table.read(days)

    accepted_attempts = get_accepted_attempts(attempts, runs)
    latest_attempts = get_latest_per_key(
        accepted_attempts, ["page", "source", "dt"], ["fetched_at", "run_id"]
    )
    selected_keys = materialize(latest_attempts.select(*ATTEMPT_KEYS))
    # Attempts are selected without their payloads, so only the selected payloads need deduplicating.
    payloads = responses.where(is_successful_response()).join(
        selected_keys, ATTEMPT_KEYS, "left_semi"
    )
    object_name = format_page_name(
        *map(F.col, ["source", "dt", "page"]), folder.request
    ).alias("object_name")
    file_count = folder.write(
        get_latest_per_key(payloads, ATTEMPT_KEYS, ["fetched_at"]).select(
            object_name, "payload"
        )
    )

    outcome_counts = dict(runs.groupBy("outcome").count().collect())
    log.info(
        "Landed %d pages in %s; runs in %s: %s",
        file_count,
        folder.root,
        run_table.name,
        outcome_counts,
    )
    return LandingReport(
        file_count, days, outcome_counts, runs, selected_keys.select(object_name)
    )
