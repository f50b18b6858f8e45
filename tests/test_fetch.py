"""Tests for feed pagination and for deriving run outcomes from the response log."""

import time
from contextlib import nullcontext
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest

from pagelake.audits.fetching import audit_rate_limits
from pagelake.operators.pagination import (
    RateLimit,
    classify_attempts,
    plan_next_requests,
    summarize_run_outcomes,
)
from pagelake.plans.fetch import fetch
from pagelake.sources.feed import read_feeds, send_requests
from tests.builders import DAY, make_page, responses, make_run_responses
from tests.support import to_multiset, timestamp_at_minute

NO_RATE_LIMIT = RateLimit(between_pages=0, before_retry=0)
TIMEOUT = None


def test_runs_end_at_first_end_marker_or_page_without_valid_response(spark):
    payload = make_page(1)
    runs = {
        "ends with {}": ([payload, "{}"], "complete", 1),
        "empty body at once": ([""], "complete", 0),
        "ends with zero": ([payload, payload, payload, "0"], "complete", 3),
        "recovers": ([[TIMEOUT, 503, payload], "[]"], "complete", 1),
        "never answers": ([[TIMEOUT] * 3], "failed", 0),
        "fails later": ([payload, payload, [500] * 3], "failed", 2),
        "answers too late": ([[500, 500, 500, payload], "{}"], "failed", 0),
        "blank is not empty": ([payload, [" ", "<html>"]], "failed", 1),
        "first answer counts": ([["{}", payload], payload], "complete", 0),
        "skips a page": ([payload, [], payload, "{}"], "cut_off", 1),
        "just stops": ([payload, payload], "cut_off", 2),
    }
    log_df = responses(
        spark,
        *[
            make_run_responses(*pages, run_id=name) * 2
            for name, (pages, *_) in runs.items()
        ],
    )
    outcomes = to_multiset(
        summarize_run_outcomes(classify_attempts(log_df)),
        "run_id",
        "outcome",
        "pages_landed",
    )
    assert outcomes == {(name, *expected): 1 for name, (_, *expected) in runs.items()}


def test_waits_one_minute_between_pages_and_retries_with_exponential_backoff(spark):
    log_df = responses(
        spark,
        make_run_responses(make_page(1), run_id="next page"),
        make_run_responses([500], run_id="first retry"),
        make_run_responses([500, 500], run_id="second retry"),
        make_run_responses([500, 500, 500], run_id="given up"),
        make_run_responses("{}", run_id="done"),
    )
    next_requests = plan_next_requests(classify_attempts(log_df)).toArrow().to_pylist()
    assert {
        r["run_id"]: (r["page"], r["attempt"], r["not_before"]) for r in next_requests
    } == {
        "next page": (1, 1, timestamp_at_minute(0.1 + 1)),
        "first retry": (0, 2, timestamp_at_minute(0.1 + 2 / 60)),
        "second retry": (0, 3, timestamp_at_minute(0.2 + 4 / 60)),
    }


def write_feeds(spark, directory, **pages_by_source):
    """Write each source's pages to local files and return the feed list that points to them."""
    lines = ["source,url"]
    for source, pages in pages_by_source.items():
        lines.append(f"{source},{directory.as_uri()}/{source}-{{page}}")
        for page_number, body in enumerate(pages):
            (directory / f"{source}-{page_number}").write_text(body, encoding="utf-8")
    (directory / "feeds.csv").write_text("\n".join(lines))
    return read_feeds(spark, str(directory / "feeds.csv"))


def test_fetch_stops_at_end_marker_or_third_failed_attempt(spark, lake, tmp_path):
    feeds = write_feeds(
        spark, tmp_path, whole=['{"1":{"name":"é"}}\r\n', "{}", "x"], broken=[]
    )

    outcomes = fetch(feeds, lake.responses, DAY, run_id="a", pace=NO_RATE_LIMIT)

    assert outcomes == {"complete": 1, "failed": 1}
    assert to_multiset(
        lake.responses.read(), "source", "page", "attempt", "http_status", "payload"
    ) == {
        ("whole", 0, 1, 200, '{"1":{"name":"é"}}\r\n'): 1,
        ("whole", 1, 1, 200, "{}"): 1,
        **{("broken", 0, attempt, None, None): 1 for attempt in (1, 2, 3)},
    }


def test_fetch_resumes_from_own_log_and_respects_rate_limit(spark, lake, tmp_path):
    feeds = write_feeds(
        spark, tmp_path, feed=["never asked for again", make_page(2), ""]
    )
    lake.responses.append(
        responses(
            spark,
            make_run_responses(make_page(1), [503]),
            make_run_responses("{}", run_id="other"),
        )
    )
    rate_limit = RateLimit(between_pages=4)
    start_time = time.time()

    assert fetch(feeds, lake.responses, DAY, run_id="a", pace=rate_limit) == {
        "complete": 1
    }

    log_df = lake.responses.read().where("run_id = 'a'")
    assert sorted(to_multiset(log_df, "page", "attempt").elements()) == [
        (0, 1),
        (1, 1),
        (1, 2),
        (2, 1),
    ]
    assert to_multiset(
        audit_rate_limits(log_df, rate_limit), "early_pages", "early_retries"
    ) == {(0, 0): 1}
    assert time.time() - start_time >= rate_limit.between_pages


def test_http_errors_and_timeouts_are_logged_not_raised(spark):
    def fake_urlopen(url, timeout):
        if url == "feed/0":
            raise HTTPError(url, 429, "slow down", None, None)
        if url == "feed/1":
            raise TimeoutError
        return nullcontext(
            SimpleNamespace(status=203, read=lambda: str(timeout).encode())
        )

    requests_df = responses(spark, make_run_responses(0, 0, 0)).selectExpr(
        "*", "'feed/{page}' AS url"
    )
    responses_df = send_requests(requests_df, fake_urlopen)
    assert to_multiset(responses_df, "page", "http_status", "payload") == {
        (0, 429, ""): 1,
        (1, None, None): 1,
        (2, 203, "30"): 1,
    }


@pytest.mark.parametrize(
    "lines", ["a,x{page}\na,y{page}", "a,unpaged", ",x{page}", "a,"]
)
def test_read_feeds_rejects_duplicate_unpaginated_or_incomplete_feeds(
    spark, tmp_path, lines
):
    (tmp_path / "feeds.csv").write_text(f"source,url\n{lines}")
    with pytest.raises(ValueError, match="just one url"):
        read_feeds(spark, str(tmp_path / "feeds.csv"))
