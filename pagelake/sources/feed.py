"""Fetch pages from paginated HTTP feeds on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from pagelake.schemas import RESPONSES_SCHEMA, TEXT, columns, extend_schema

PAGE_PLACEHOLDER = "{page}"
TIMEOUT_SECONDS = 30

_FEEDS_SCHEMA = columns(source=TEXT, url=TEXT)
_RAW_RESPONSES_SCHEMA = extend_schema(RESPONSES_SCHEMA, payload=BinaryType())


def read_feeds(spark: SparkSession, path: str) -> DataFrame:
    """Read feeds from a CSV with a header, requiring one `url` containing `{page}` per `source`."""
    feeds_df = spark.read.csv(
        path, _FEEDS_SCHEMA, header=True, enforceSchema=False, mode="FAILFAST"
    )
    is_paginated = F.col("url").contains(PAGE_PLACEHOLDER)
    invalid_feed = (
        feeds_df.groupBy("source")
        .agg(
            ((F.count("source") == 1) & (F.count_if(is_paginated) == 1)).alias(
                "is_sound"
            )
        )
        .where(~F.col("is_sound"))
        .first()
    )
    if invalid_feed:
        raise ValueError(
            f"{path}: {invalid_feed.source} needs just one url, with {PAGE_PLACEHOLDER}"
        )
    return feeds_df


def send_requests(
    requests: DataFrame, opener: Callable = urlopen, timeout: float = TIMEOUT_SECONDS
) -> DataFrame:
    """Send each request once and return one response log row per request.

    Each request identifies its run, `page` and `attempt`, and has a `url` containing `{page}`.
    Status and body are null if no response was received. Every action on the result resends the
    requests, so write it to storage immediately.

    Args:
        opener: Replacement for `urllib.request.urlopen`, for example to add credentials.
    """
    arrow_schema = to_arrow_schema(_RAW_RESPONSES_SCHEMA)

    def fetch_page(url: str) -> dict:
        try:
            with opener(url, timeout=timeout) as response:
                status, body = response.status or HTTPStatus.OK, response.read()
        except HTTPError as error:
            status, body = error.code, b""
        except (OSError, HTTPException):
            status = body = None
        return {"http_status": status, "payload": body, "fetched_at": datetime.now(UTC)}

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [request | fetch_page(request["url"])], arrow_schema
                )

    url = F.replace("url", F.lit(PAGE_PLACEHOLDER), F.col("page").cast("string"))
    return (
        requests.withColumn("url", url)
        .repartition(requests.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(fetch_partition, _RAW_RESPONSES_SCHEMA)
        .withColumn("payload", F.col("payload").cast("string"))
    )
