"""Builders for small test inputs. All pages, feeds and games in the tests are synthetic."""

import json
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame

from pagelake.schemas import (
    BRONZE_SCHEMA,
    LONG,
    RESPONSES_SCHEMA,
    SILVER_SCHEMA,
    TEXT,
    columns,
)
from tests.support import make_df, timestamp_at_minute

DAY = "2026-03-01"
NEXT_DAY = "2026-03-02"
THIRD_DAY = "2026-03-03"
NUMBERS_SCHEMA = columns(n=LONG, dt=TEXT)


def make_page(*appids: int, **fields) -> str:
    """Build a JSON page with one record per app ID, each with the given fields."""
    return json.dumps({str(appid): {"appid": appid, **fields} for appid in appids})


def make_run_responses(
    *pages, source="feed", dt=DAY, run_id="a", start=0
) -> list[dict]:
    """Build a run's responses. Each page is a payload, an error status, or a list of such attempts."""
    return [
        {
            "source": source,
            "dt": dt,
            "run_id": run_id,
            "page": page_number,
            "attempt": attempt,
            "fetched_at": timestamp_at_minute(start + page_number + attempt / 10),
            "http_status": response if not isinstance(response, str) else 200,
            "payload": response if isinstance(response, str) else None,
        }
        for page_number, page_responses in enumerate(pages)
        for attempt, response in enumerate(
            page_responses if isinstance(page_responses, list) else [page_responses], 1
        )
    ]


def responses(spark, *runs: list[dict]) -> DataFrame:
    """Build a response log DataFrame from the given runs."""
    return make_df(spark, RESPONSES_SCHEMA, [row for run in runs for row in run])


def make_bronze_row(
    payload: str | None = None, source_file: str = "a", **lineage
) -> dict:
    """Build a bronze row, using defaults for unspecified lineage fields."""
    defaults = {
        "dt": DAY,
        "run_id": "a",
        "page": 0,
        "ingestion_timestamp": timestamp_at_minute(0),
    }
    return defaults | {"payload": payload, "source_file": source_file} | lineage


def bronze_pages(spark, *pages: dict) -> DataFrame:
    """Build a bronze DataFrame. Each row gets a unique `source_file` unless it specifies one."""
    rows = [
        make_bronze_row(source_file=f"file-{index}") | row
        for index, row in enumerate(pages)
    ]
    return make_df(spark, BRONZE_SCHEMA, rows)


def game(appid: int | None = 1, dt: str | None = DAY, **fields) -> dict:
    """Build a silver row with default lineage fields."""
    return {
        "appid": appid,
        "dt": dt,
        "run_id": "a",
        "ingestion_timestamp": timestamp_at_minute(0),
    } | fields


def games(spark, *rows: dict) -> DataFrame:
    """Build a silver DataFrame. Rows default to `appid=1` and `dt=DAY`."""
    return make_df(spark, SILVER_SCHEMA, [game(**row) for row in rows])


def make_numbers_df(spark, numbers_by_day: dict) -> DataFrame:
    """Build the rows of a minimal partitioned table from a mapping of day to numbers."""
    return make_df(
        spark,
        NUMBERS_SCHEMA,
        [{"n": n, "dt": day} for day in numbers_by_day for n in numbers_by_day[day]],
    )


def collect_numbers_by_day(table) -> dict:
    """Collect a table into a mapping of day to sorted numbers."""
    numbers_by_day = {}
    for row in table.read().orderBy("n").collect():
        numbers_by_day.setdefault(row.dt, []).append(row.n)
    return numbers_by_day


def to_local_path(uri: str) -> Path:
    """Convert a `file:` URI to a local path."""
    return Path(uri.removeprefix("file:"))


def write_landing_file(lake, name: str, content: str, dt=DAY, source="feed") -> None:
    """Write a file directly to a landing partition, simulating an external writer."""
    path = (
        to_local_path(lake.landing.root)
        / source
        / "raw/request=all"
        / f"dt={dt}"
        / name
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task's first attempt after it emits all of its output."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(yield_then_fail_once, df.schema)
