"""Tests for landing, ingestion and staging, individually and as an end-to-end daily load."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from pagelake.audits.pages import quarantine_pages
from pagelake.plans.bronze import ingest
from pagelake.plans.daily import catch_up, run_daily_load
from pagelake.plans.land import land
from pagelake.plans.silver import stage
from pagelake.schemas import INT, LANDING_FILES_SCHEMA, TEXT, DatasetSpec, columns
from tests.builders import (
    DAY,
    NEXT_DAY,
    THIRD_DAY,
    bronze_pages,
    fail_first_task_attempt,
    to_local_path,
    make_page,
    write_landing_file,
    responses,
    make_run_responses,
)
from tests.support import to_multiset, make_df, timestamp_at_minute

FOLDER = f"feed/raw/request=all/dt={DAY}"


def read_landed_files(lake) -> dict[str, str]:
    root = to_local_path(lake.landing.root)
    files = [path for path in root.rglob("*") if path.is_file()]
    return {str(path.relative_to(root)): path.read_bytes().decode() for path in files}


def test_land_preserves_exact_bytes_and_keeps_pages_fetched_before_failure(spark, lake):
    body = ' {"1":\r\n{"name":"é😀\\u00e9"}}\n'
    report = land(
        responses(spark, make_run_responses(body, [500] * 3, make_page(3))),
        lake.landing,
        lake.runs,
    )

    assert read_landed_files(lake) == {f"{FOLDER}/page=0000.json": body}
    assert (report.files, report.outcomes) == (1, {"failed": 1})
    assert to_multiset(lake.runs.read(), "run_id", "outcome", "pages_landed") == {
        ("a", "failed", 1): 1
    }


def test_shorter_rerun_overwrites_matching_files_and_keeps_others(spark, lake):
    land(
        responses(spark, make_run_responses(make_page(1), make_page(2), "{}")),
        lake.landing,
        lake.runs,
    )
    land(
        responses(spark, make_run_responses(make_page(3), "{}", run_id="b")),
        lake.landing,
        lake.runs,
    )
    assert read_landed_files(lake) == {
        f"{FOLDER}/page=0000.json": make_page(3),
        f"{FOLDER}/page=0001.json": make_page(2),
    }


def test_task_retry_leaves_no_duplicate_or_temporary_files(spark, lake):
    files = {f"a/{number}": str(number) for number in range(20)}
    rows = [{"object_name": name, "payload": text} for name, text in files.items()]
    assert (
        lake.landing.write(
            fail_first_task_attempt(
                make_df(spark, LANDING_FILES_SCHEMA, rows).coalesce(2)
            )
        )
        == 20
    )
    assert read_landed_files(lake) == files


def test_landing_reads_files_with_special_names(spark, lake):
    assert lake.landing.all_files().isEmpty()
    visible = {"top": "1", "a/_trash/x": "2", "a/.old/b/x.gz": "3", "a:b/c:d*": "4"}
    files = visible | {"a/_SUCCESS": "5", ".hidden": "6", "a/empty": ""}
    rows = [{"object_name": name, "payload": text} for name, text in files.items()]
    lake.landing.write(make_df(spark, LANDING_FILES_SCHEMA, rows))

    assert dict(lake.landing.all_files().drop("modified_at").collect()) == files
    assert dict(lake.landing.files().drop("modified_at").collect()) == visible


@pytest.mark.parametrize("name", ["../outside", "/absolute", "a//b", "a/"])
def test_landing_write_rejects_unsafe_paths(spark, lake, name):
    with pytest.raises(
        SparkRuntimeException, match="not a name inside the landing folder"
    ):
        lake.landing.write(
            make_df(
                spark, LANDING_FILES_SCHEMA, [{"object_name": name, "payload": "x"}]
            )
        )


def test_ingest_writes_one_row_per_file_with_lineage_columns(lake):
    write_landing_file(lake, "page=0007.json", "not\r\njson")
    write_landing_file(lake, "page=0008.json", "")
    write_landing_file(lake, "_SUCCESS", "done")

    report = ingest(lake.landing, lake.bronze, run_id="r", at=timestamp_at_minute(5))

    assert (report.rows, report.refused) == ({DAY: 1}, {})
    assert lake.bronze.read().toArrow().to_pylist() == [
        {
            "payload": "not\r\njson",
            "ingestion_timestamp": timestamp_at_minute(5),
            "ingestion_date": date(2026, 3, 1),
            "source": "feed",
            "run_id": "r",
            "dt": DAY,
            "page": 7,
            "source_file": f"{FOLDER}/page=0007.json",
        }
    ]


def test_ingest_loads_only_requested_days_and_leaves_rejected_day_unchanged(lake):
    for day in (DAY, NEXT_DAY, THIRD_DAY):
        write_landing_file(lake, "page=0000.json", make_page(1), day)
    ingest(lake.landing, lake.bronze, run_id="first")
    write_landing_file(lake, "notes.txt", "stray", source="other")

    report = ingest(
        lake.landing, lake.bronze, [DAY, NEXT_DAY, "absent"], run_id="second"
    )

    assert report.rows == {NEXT_DAY: 1, "absent": 0}
    assert report.refused == {DAY: f"other/raw/request=all/dt={DAY}/notes.txt"}
    runs = dict(lake.bronze.read().select("dt", "run_id").collect())
    assert runs == {DAY: "first", NEXT_DAY: "second", THIRD_DAY: "first"}


def test_stage_deduplicates_by_timestamp_then_page_then_file_then_position(spark, lake):
    def make_row(appid, title, **lineage):
        return {"payload": make_page(appid, name=title), **lineage}

    pages = [
        make_row(1, "Wins", ingestion_timestamp=timestamp_at_minute(1)),
        make_row(1, "loses", page=9),
        make_row(2, "WINS", page=1),
        make_row(2, "loses", source_file="z"),
        make_row(3, "wins", source_file="é"),
        make_row(3, "loses", source_file="y"),
        {"payload": '{"k":{"appid":4,"name":"loses"},"k":{"appid":4,"name":"wins"}}'},
        {"payload": '{"5":null,"6":{"appid":"6","name":"wins"}}'},
    ]
    lake.bronze.overwrite(bronze_pages(spark, *pages))

    assert stage(lake.bronze, lake.silver) == {DAY: 5}
    deduplicated = to_multiset(lake.silver.read(), "appid", "game_title")
    assert deduplicated == {(appid, "wins"): 1 for appid in (1, 2, 3, 4, None)}


def test_stage_applies_only_unicode_lowercasing_to_names(spark, lake):
    record = {"name": " İSTANBUL ΟΔΟΣ ", "publisher": "ẞ, LLC", "owners": "N/A"}
    lake.bronze.overwrite(bronze_pages(spark, {"payload": make_page(1, **record)}))
    stage(lake.bronze, lake.silver)
    staged = to_multiset(
        lake.silver.read(), "game_title", "developer", "publisher", "owners"
    )
    assert staged == {(record["name"].lower(), None, "ß, llc", "N/A"): 1}


def test_restaging_overwrites_partition_unless_it_yields_no_records(spark, lake):
    first_batch = [{"payload": make_page(1, 2), "dt": day} for day in (DAY, NEXT_DAY)]
    second_batch = [{"payload": make_page(2, 3)}, {"payload": "<html>", "dt": NEXT_DAY}]
    for pages in (first_batch, second_batch):
        lake.bronze.overwrite(bronze_pages(spark, *pages))
        counts = stage(lake.bronze, lake.silver, [DAY, NEXT_DAY, THIRD_DAY])

    assert counts == {DAY: 2, NEXT_DAY: 2, THIRD_DAY: 0}
    expected = [(DAY, 2), (DAY, 3), (NEXT_DAY, 1), (NEXT_DAY, 2)]
    assert sorted(to_multiset(lake.silver.read(), "dt", "appid").elements()) == expected


def test_strict_staging_reports_malformed_page_and_writes_nothing(spark, lake):
    lake.bronze.overwrite(
        bronze_pages(spark, {"payload": make_page(1)}, {"payload": make_page(2)[:-1]})
    )
    with pytest.raises(SparkRuntimeException, match="file-1 is no page: invalid_json"):
        stage(lake.bronze, lake.silver, strict=True)
    assert lake.silver.read().isEmpty()


def test_stage_supports_custom_dataset_spec(spark, lake):
    stock_spec = DatasetSpec(
        columns(shop=TEXT, item=INT, n=INT), ("shop", "item"), {"n": "left"}, ("shop",)
    )
    payload = '{"a":{"shop":"X","item":1,"n":5},"b":{"shop":"x","item":1,"n":4},"c":{"item":1}}'
    lake.bronze.overwrite(bronze_pages(spark, {"payload": payload}))
    stage(lake.bronze, lake.silver, dataset=stock_spec, strict=True)
    assert to_multiset(lake.silver.read(), "shop", "item", "left") == {
        ("x", 1, 4): 1,
        (None, 1, None): 1,
    }


def test_corrected_day_is_removed_from_quarantine(spark, lake):
    malformed = [{"payload": "<html>", "dt": day} for day in (DAY, NEXT_DAY)]
    quarantine_pages(bronze_pages(spark, *malformed), lake.serving)
    quarantine_pages(bronze_pages(spark, {"payload": make_page(1)}), lake.serving)
    quarantined = to_multiset(lake.serving.read(), "dt", "payload", "reason")
    assert quarantined == {(NEXT_DAY, "<html>", "invalid_json"): 1}


def test_daily_load_publishes_source_only_after_its_latest_run_completes(spark, lake):
    runs = [
        make_run_responses(make_page(1), "{}"),
        make_run_responses(make_page(2), make_page(3), [500] * 3, source="slow"),
    ]
    report = run_daily_load(responses(spark, *runs), lake, run_id="r")
    assert (report.landing.files, report.held_back) == (3, 1)
    assert report.bronze.rows == report.silver == report.serving.rows == {DAY: 1}

    runs.append(
        make_run_responses(make_page(4), "{}", source="slow", run_id="b", start=60)
    )
    for _ in range(2):
        report = run_daily_load(responses(spark, *runs), lake, run_id="r")
        assert (report.held_back, report.serving.action) == (0, "incremental")
        assert to_multiset(lake.serving.read(), "appid") == {(1,): 1, (3,): 1, (4,): 1}


def test_incomplete_refetch_leaves_serving_rows_of_its_source_unchanged(spark, lake):
    runs = [
        make_run_responses(make_page(1), "{}"),
        make_run_responses(make_page(2), "{}", source="slow"),
    ]
    run_daily_load(responses(spark, *runs), lake, run_id="first")
    runs.append(make_run_responses(make_page(3), "{}", run_id="b", start=60))
    runs.append(make_run_responses(make_page(4), source="slow", run_id="b", start=60))
    land(responses(spark, *runs), lake.landing, lake.runs)

    assert catch_up(lake, run_id="second").held_back == 1
    assert to_multiset(lake.serving.read(), "appid", "run_id") == {
        (3, "second"): 1,
        (2, "first"): 1,
    }
