"""Fetch paginated feeds concurrently and append the results to the response log."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.operators.pagination import (
    DEFAULT_RATE_LIMIT,
    RateLimit,
    classify_attempts,
    plan_next_requests,
    find_run_stop_points,
)
from pagelake.schemas import RESPONSES_SCHEMA
from pagelake.session import materialize, new_scratch_path
from pagelake.sources.feed import send_requests
from pagelake.sources.log_table import AppendOnlyTable
from pagelake.sources.parquet import ParquetTable

log = logging.getLogger(__name__)


def fetch(
    feeds: DataFrame,
    responses: ParquetTable,
    day: str,
    *,
    run_id: str,
    pace: RateLimit = DEFAULT_RATE_LIMIT,
    send: Callable[[DataFrame], DataFrame] = send_requests,
) -> dict[str, int]:
    """Fetch each feed (`source`, `url`) until it ends or fails, and return run counts by outcome.

    Requests are sent in batches of one per feed, and no executor is blocked while waiting between
    batches. The next requests are derived solely from the response log, so a job restarted with the
    same day and run ID resumes where it stopped.
    """
    spark = responses.spark
    responses.create(RESPONSES_SCHEMA)
    previous_attempts = classify_attempts(
        responses.read([day]).where(F.col("run_id") == run_id)
    )
    attempt_log = AppendOnlyTable(
        spark, new_scratch_path(spark, "attempts"), previous_attempts.schema
    )
    attempt_log.append(previous_attempts)
    initial_columns = {
        "dt": F.lit(day),
        "run_id": F.lit(run_id),
        "page": F.lit(0),
        "attempt": F.lit(1),
    }

    while True:
        attempts = attempt_log.read()
        initial_requests = feeds.join(attempts, "source", "left_anti").withColumns(
            initial_columns
        )
        next_requests = plan_next_requests(attempts, pace).join(feeds, "source")
        batch = materialize(
            next_requests.unionByName(initial_requests, allowMissingColumns=True)
        )
        batch_size, not_before = batch.agg(
            F.count("*"), F.max("not_before").cast("double")
        ).first()
        if batch_size == 0:
            break
        time.sleep(max(0, (not_before or 0) - time.time()))
        batch_responses = materialize(send(batch))
        responses.append(batch_responses.hint("rebalance"))
        attempt_log.append(classify_attempts(batch_responses))

    outcome_counts = dict(
        find_run_stop_points(attempts).groupBy("outcome").count().collect()
    )
    log.info(
        "Fetched %s into %s; runs by outcome: %s", day, responses.name, outcome_counts
    )
    return outcome_counts
