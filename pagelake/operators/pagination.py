"""Derive each fetch run's pagination state and next request from the response log.

A run requests pages 0, 1, 2, ... for one source and day. The first successful attempt for a page is
accepted. The run stops at the first page that returns an end marker or has no successful attempt.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake.functions.json_pages import is_empty_json, is_json
from pagelake.operators.latest import get_latest_per_key
from pagelake.operators.skew import join_summary

RUN_KEYS = ["source", "dt", "run_id"]
ATTEMPT_KEYS = [*RUN_KEYS, "page", "attempt"]
MAX_ATTEMPTS = 3
MIN_ERROR_STATUS = 400
THROTTLED_STATUS = 429


@dataclass(frozen=True)
class RateLimit:
    """A feed's required delays, in seconds, between pages and before a page's first retry."""

    between_pages: int = 60
    before_retry: int = 2

    def seconds_before(self, attempt: Column) -> Column:
        """Return the delay before an attempt within the limit. The backoff doubles on each retry."""
        backoff = self.before_retry * F.pow(F.lit(2), attempt - 2)
        delay = F.when(attempt == 1, self.between_pages)
        return delay.when(attempt.between(2, MAX_ATTEMPTS), backoff).cast("int")


DEFAULT_RATE_LIMIT = RateLimit()


def is_successful_response() -> Column:
    """Return whether a response is within the attempt limit and has a non-error HTTP status."""
    return _is_within_attempt_limit() & (F.col("http_status") < MIN_ERROR_STATUS)


def classify_attempts(responses: DataFrame) -> DataFrame:
    """Classify each response and drop its payload so that downstream steps do not carry it.

    `has_data` is true for a data page, false for an end marker and null for a failed attempt. An
    attempt succeeds if it is within the limit, has no error status, and its body is JSON or absent.
    """
    payload = F.col("payload")
    is_successful = is_successful_response()
    is_end_marker = payload.isNull() | (payload == "") | is_empty_json(payload)
    return responses.select(
        *ATTEMPT_KEYS,
        "fetched_at",
        F.when(
            is_successful, F.when(is_end_marker, False).when(is_json(payload), True)
        ).alias("has_data"),
        F.octet_length(payload).alias("payload_bytes"),
    )


def find_run_stop_points(attempts: DataFrame) -> DataFrame:
    """Return each run's `outcome`, `pages_landed` and `next_attempt` from `classify_attempts` output.

    A run is `complete` if it reached its end marker, `failed` if its next page was requested without
    success, and `cut_off` if that page was never requested. `next_attempt` is the first unused
    attempt number for that page, if any.

    The first page without data is either page 0 or follows a page with data. Generating those as
    candidates finds it by aggregation alone, without sorting an entire run in one task.
    """
    page = F.col("page").cast("long")
    attempt = F.col("attempt")
    has_data = F.col("has_data")
    is_candidate_attempt = (F.col("candidate") == page) & _is_within_attempt_limit()
    attempt_numbers = range(1, MAX_ATTEMPTS + 1)
    candidates = F.array(F.lit(0), page, F.when(has_data, page + 1))
    pages = (
        attempts.withColumn("candidate", F.explode(candidates))
        .where(F.col("candidate") >= 0)
        .groupBy(*RUN_KEYS, "candidate")
        .agg(
            F.min_by(
                has_data, F.when(is_candidate_attempt & has_data.isNotNull(), attempt)
            ).alias("has_data"),
            F.bool_or(F.col("candidate") == page).alias("requested"),
            *[
                F.bool_or(is_candidate_attempt & (attempt == n)).alias(f"tried_{n}")
                for n in attempt_numbers
            ],
        )
    )
    outcome = (
        F.when(~has_data, "complete")
        .when(F.col("requested"), "failed")
        .otherwise("cut_off")
    )
    stop_point = F.struct(
        F.col("candidate").alias("pages_landed"),
        outcome.alias("outcome"),
        F.coalesce(*[F.when(~F.col(f"tried_{n}"), n) for n in attempt_numbers]).alias(
            "next_attempt"
        ),
    )
    return (
        pages.where(~has_data.eqNullSafe(True))
        .groupBy(*RUN_KEYS)
        .agg(F.min(stop_point).alias("stop"))
        .select(*RUN_KEYS, "stop.outcome", "stop.pages_landed", "stop.next_attempt")
    )


def summarize_run_outcomes(attempts: DataFrame) -> DataFrame:
    """Return each run's outcome and attempt counts; `ignored` counts attempts past its stop point."""
    distinct_attempts = attempts.distinct()
    return (
        join_summary(
            distinct_attempts, find_run_stop_points(distinct_attempts), RUN_KEYS
        )
        .groupBy(*RUN_KEYS, "outcome", "pages_landed")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            F.count_if(F.col("page") > F.col("pages_landed")).alias("ignored"),
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
        )
    )


def find_incomplete_fetches(outcomes: DataFrame) -> DataFrame:
    """Return the latest run for each source and day, if that run did not reach its end marker."""
    latest_runs = get_latest_per_key(outcomes, ["source", "dt"], ["ended_at", "run_id"])
    return latest_runs.where(F.col("outcome") != "complete")


def get_accepted_attempts(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the first successful attempt for each page below its run's `pages_landed` in `runs`."""
    page = F.col("page")
    successful_attempts = (
        join_summary(
            attempts.where("has_data"), runs.select(*RUN_KEYS, "pages_landed"), RUN_KEYS
        )
        .where((page >= 0) & (page < F.col("pages_landed")))
        .withColumn("earliness", -F.col("attempt"))
    )
    accepted_attempts = get_latest_per_key(
        successful_attempts, ["page", *RUN_KEYS], ["earliness"]
    )
    return accepted_attempts.select(*ATTEMPT_KEYS, "fetched_at", "payload_bytes")


def compute_run_status(attempts: DataFrame) -> DataFrame:
    """Return the status and ready page and byte counts of each run, including runs in progress.

    A run is `failed` only once its next page has exhausted all attempts; until then it is `waiting`.
    """
    status = (
        F.when(F.col("outcome") == "complete", "complete")
        .when(F.col("next_attempt").isNull(), "failed")
        .otherwise("waiting")
    )
    attempt_with_data = F.when(F.col("has_data"), F.col("attempt"))
    pages = attempts.groupBy(*RUN_KEYS, "page").agg(
        F.min_by("payload_bytes", attempt_with_data).alias("bytes")
    )
    is_ready = F.col("page").between(0, F.col("pages_landed") - 1)
    return (
        join_summary(pages, find_run_stop_points(attempts), RUN_KEYS)
        .groupBy(
            *RUN_KEYS,
            status.alias("status"),
            F.col("pages_landed").alias("pages_ready"),
        )
        .agg(F.sum(F.when(is_ready, F.col("bytes")).otherwise(0)).alias("bytes_ready"))
    )


def plan_next_requests(
    attempts: DataFrame, rate_limit: RateLimit = DEFAULT_RATE_LIMIT
) -> DataFrame:
    """Return each waiting run's next `page`, `attempt` and earliest request time (`not_before`)."""
    delay = rate_limit.seconds_before(F.col("attempt"))
    return (
        find_run_stop_points(attempts)
        .where((F.col("outcome") != "complete") & F.col("next_attempt").isNotNull())
        .join(
            attempts.groupBy(*RUN_KEYS).agg(F.max("fetched_at").alias("ended_at")),
            RUN_KEYS,
        )
        .withColumns(
            {
                "page": F.col("pages_landed").cast("int"),
                "attempt": F.col("next_attempt"),
            }
        )
        .select(
            *ATTEMPT_KEYS,
            F.timestamp_add("SECOND", delay, "ended_at").alias("not_before"),
        )
    )


def _is_within_attempt_limit() -> Column:
    return F.col("attempt").between(1, MAX_ATTEMPTS)
