"""Audit fetch runs for compliance with the feed's rate limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.operators.pagination import (
    ATTEMPT_KEYS,
    DEFAULT_RATE_LIMIT,
    MAX_ATTEMPTS,
    RUN_KEYS,
    THROTTLED_STATUS,
    RateLimit,
)


def audit_rate_limits(
    responses: DataFrame,
    rate_limit: RateLimit = DEFAULT_RATE_LIMIT,
    sent_at: str = "fetched_at",
) -> DataFrame:
    """Count the requests per run that were sent early, exceeded the retry limit or were throttled.

    A retry's delay is measured from the previous attempt, and a first attempt's delay from the
    last response for the previous page. Joining on keys avoids sorting a long run in a single
    task. Response bodies are not read. `sent_at` names the send time column and defaults to the
    response time for logs that do not record one.
    """
    page = F.col("page").cast("long")
    attempt = F.col("attempt").cast("long")
    with_sent_at = responses.withColumn("sent_at", F.col(sent_at))
    requests = with_sent_at.select(
        *ATTEMPT_KEYS, "sent_at", "fetched_at", "http_status"
    ).distinct()
    retries = requests.where(attempt >= 1).select(
        *RUN_KEYS, page, attempt + 1, "fetched_at"
    )
    next_pages = requests.groupBy(*RUN_KEYS, page + 1).agg(
        F.lit(1), F.max("fetched_at")
    )
    predecessors = retries.union(next_pages).toDF(*ATTEMPT_KEYS, "previous_at")

    allowed_at = F.timestamp_add(
        "SECOND", rate_limit.seconds_before(attempt), "previous_at"
    )
    is_early = F.col("sent_at") < allowed_at
    return (
        requests.join(predecessors, ATTEMPT_KEYS, "left")
        .groupBy(*RUN_KEYS)
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_early & (attempt == 1)).alias("early_pages"),
            F.count_if(is_early & (attempt > 1)).alias("early_retries"),
            F.count_if(attempt > MAX_ATTEMPTS).alias("extra_attempts"),
            F.count_if(F.col("http_status") == THROTTLED_STATUS).alias("throttled"),
        )
    )
