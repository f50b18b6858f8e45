"""Tests for pipeline audit queries, using synthetic rows and hand-computed results."""

import json

from tests.builders import DAY, NEXT_DAY, make_bronze_row, game, make_page
from tests.support import timestamp_at_minute, rows

FOLDER = f"feed/raw/request=all/dt={DAY}"


def make_landing_file(name, minute=0, payload="{}"):
    return {
        "object_name": f"{FOLDER}/{name}",
        "payload": payload,
        "modified_at": timestamp_at_minute(minute),
    }


def test_landing_name_check_returns_first_matching_verdict(answer):
    files = [
        make_landing_file("page=0007.json"),
        make_landing_file("page=12345.json"),
        make_landing_file("page=3.json.page=4.json"),
        make_landing_file("page=2147483648.json"),
        make_landing_file("PAGE=0001.json"),
        make_landing_file("notes", payload=""),
        make_landing_file("_page=0001.json", payload=""),
        make_landing_file("deeper/.page=0001.json"),
    ]
    columns = "source", "dt", "verdict", "page", "proper_name"
    assert answer("landing_name_check", *columns, landing_files=files) == rows(
        ("feed", DAY, "ok", 7, f"{FOLDER}/page=0007.json"),
        ("feed", DAY, "ok", 12345, f"{FOLDER}/page=12345.json"),
        ("feed", DAY, "misnamed", 3, f"{FOLDER}/page=0003.json"),
        *[
            ("feed", DAY, verdict, None, None)
            for verdict in ("no_page", "no_page", "empty", "hidden")
        ],
        (None, None, "out_of_scope", None, None),
    )


def test_page_is_stale_only_if_strictly_older_than_lower_numbered_page(answer):
    modified_minutes = {"0000": 5, "0001": 5, "1": 9, "0004": 8, "0006": 9}
    files = [
        make_landing_file(f"page={page}.json", minute)
        for page, minute in modified_minutes.items()
    ]
    files.append(make_landing_file("page=0002.json", 99, payload=""))
    report = answer("landing_gaps_and_stale_pages", landing_files=files)
    assert report == rows(("feed", DAY, 5, 6, 3, 2, 1, 1))


def test_rescan_compares_each_file_with_latest_ingested_version(answer):
    def make_ingested_row(page, payload, minute):
        name = f"{FOLDER}/page={page}.json"
        return make_bronze_row(
            payload,
            name,
            source="feed",
            ingestion_timestamp=timestamp_at_minute(minute),
        )

    files = [make_landing_file(f"page={page}.json", payload="a") for page in range(4)]
    bronze = [
        make_ingested_row(0, "b", 0),
        make_ingested_row(0, "a", 1),
        make_ingested_row(1, "a", 0),
        make_ingested_row(1, "a ", 1),
    ]
    tables = {
        "landing_rescan": files,
        "bronze_pages": [*bronze, make_ingested_row(9, "a", 0)],
    }
    assert answer("rescan_backlog", **tables) == rows(("feed", DAY, 2, 1, 1, 1))


def test_request_is_early_if_sent_within_required_delay_after_last_response(answer):
    # (page, attempt, request time, response time), with times in seconds.
    timings = [
        (0, 1, 0, 3),
        (0, 2, 5, 6),
        (0, 3, 9, 30),
        (1, 1, 90, 93),
        (2, 1, 150, 180),
    ]
    log = [
        {"source": "feed", "dt": DAY, "run_id": "a", "page": page, "attempt": attempt}
        | {
            "sent_at": timestamp_at_minute(sent_sec / 60),
            "fetched_at": timestamp_at_minute(fetched_sec / 60),
        }
        for page, attempt, sent_sec, fetched_sec in timings * 2
    ]
    assert answer("request_pacing", fetch_requests=log) == rows(
        ("feed", DAY, "a", 5, 1, 1, 0, 0)
    )


def test_schema_drift_uses_last_duplicate_field_and_deduplicates_pages(answer):
    duplicate_page = make_bronze_row(
        '{"1":{"ccu":1,"ccu":"1","CCU":1e0},"1":{"ccu":"x","":[]},"2":null}'
    )
    other_pages = [
        make_bronze_row('{"1":{"ccu":null,"":[]}}', "b"),
        make_bronze_row('{"1":{"x":1},"2":3}', "c"),
    ]
    assert answer(
        "record_schema_drift",
        bronze_pages=[duplicate_page, duplicate_page, *other_pages],
    ) == rows(
        (DAY, "ccu", "string", 2, True),
        (DAY, "ccu", "null", 1, True),
        (DAY, "CCU", "decimal", 1, False),
        (DAY, "", "array", 2, False),
    )


def test_schema_drift_handles_wide_records_and_large_values(answer):
    fields = json.dumps({f"f{index}": True for index in range(100_000)})[1:-1]
    payload = f'{{"1":{{{fields},"f7":{"9" * 1001},"f8":{"[" * 5000}{"]" * 5000}}}}}'
    type_counts = answer(
        "record_schema_drift", "json_type", bronze_pages=[make_bronze_row(payload)]
    )
    assert type_counts == {("boolean",): 99_998, ("integer",): 1, ("array",): 1}


def test_duplicate_audit_compares_records_before_lowercasing(answer):
    latest_metadata = {"ingestion_timestamp": timestamp_at_minute(1)}
    pages = [
        *[make_bronze_row(make_page(1, 2, name="old"))] * 2,
        make_bronze_row(
            '{"1":{"appid":1,"name":"A"},"1":{"appid":1,"name":"a"},"2":{}}',
            **latest_metadata,
        ),
        make_bronze_row(
            '{"1":{"appid":1,"name":"a","ccu":null},"2":null}', "b", **latest_metadata
        ),
    ]
    assert answer("duplicate_record_audit", bronze_pages=pages) == rows(
        (DAY, 1, 4, 2, 3, 2)
    )


def test_reconciliation_counts_duplicate_pages_and_collapses_null_ids_to_one_row(
    answer,
):
    pages = [make_bronze_row('{"1":{"appid":1},"2":{"appid":"2"},"3":null}')] * 2
    pages += [make_bronze_row("{}", "b"), make_bronze_row("<html>", "c", dt=NEXT_DAY)]
    assert answer("staging_reconciliation", bronze_pages=pages) == rows(
        (DAY, 3, 1, 6, 4, 2, 4), (NEXT_DAY, 1, 1, 0, 0, 0, 0)
    )


def test_staging_preview_ignores_lineage_and_retained_partitions(answer):
    pages = [
        make_bronze_row(make_page(1, 2, 3, None, name="A")),
        make_bronze_row("{}", "b", dt=NEXT_DAY),
    ]
    silver = [game(appid, game_title="a", run_id="older") for appid in (1, 4, 5, None)]
    silver += [game(2), game(1, NEXT_DAY)]
    preview = answer("staging_preview", bronze_pages=pages, silver_games=silver)
    assert preview == rows((DAY, 5, 4, 1, 2, 1))


def test_column_profile_measures_text_in_code_points_and_includes_null_partition(
    answer,
):
    titles = ["", "a😀", "A😀", "a😀", None]
    silver = [game(n - 1, game_title=title) for n, title in enumerate(titles)] + [
        game(7, None)
    ]
    profile = answer("silver_column_profile", silver_games=silver)
    assert profile.total() == 2 * 17
    assert profile >= rows(
        (DAY, "appid", 5, 0, 5, -1, 3),
        (DAY, "game_title", 5, 1, 3, 0, 2),
        (DAY, "ccu", 5, 5, 0, None, None),
        (None, "appid", 1, 0, 1, 7, 7),
    )


def test_serving_drift_matches_null_ids_and_detects_lineage_changes(answer):
    silver = [game(1), game(2), game(None), game(None, NEXT_DAY), game(1, None)]
    serving = [game(1), game(1, run_id="other"), game(3), game(4), *silver[2:4]]
    assert answer("serving_drift", silver_games=silver, serving_games=serving) == rows(
        (DAY, 3, 5, 1, 2, 1, 1, False), (NEXT_DAY, 1, 1, 0, 0, 0, 0, True)
    )
