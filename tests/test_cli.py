"""Tests that run CLI commands in sequence on a small lake, as a scheduler would."""

import json
import subprocess
import sys
from pathlib import Path

import pytest

import pagelake
from pagelake.cli.main import FAILED, NEEDS_ATTENTION, parse_args, run_command
from pagelake.registry import get_named_queries
from pagelake.schemas import SILVER_SCHEMA
from pagelake.sources.merging import KeyedTable
from pagelake.sources.parquet import ParquetTable
from tests.builders import (
    DAY,
    NEXT_DAY,
    games,
    make_page,
    write_landing_file,
    responses,
    make_run_responses,
)
from tests.support import to_multiset


@pytest.fixture
def command(spark, lake, capsys):
    """Run a command on the lake, check its exit status and return its report."""

    def invoke(line: str, expected_status: int = 0):
        path_flag = "--data" if line.startswith("query") else "--lake"
        assert (
            run_command(spark, parse_args([*line.split(), path_flag, lake.root]))
            == expected_status
        )
        return json.loads(capsys.readouterr().out or "null")

    return invoke


def test_pipeline_stages_run_individually(command, lake, tmp_path):
    for page, body in enumerate([make_page(1, 2, name="A"), "{}"]):
        (tmp_path / f"page-{page}").write_text(body)
    (tmp_path / "feeds.csv").write_text(
        f"source,url\nfeed,{tmp_path.as_uri()}/page-{{page}}"
    )

    fetch_report = command(
        f"fetch --feeds {tmp_path}/feeds.csv --day {DAY} --run-id r --pause 0"
    )
    assert fetch_report == {"runs": {"complete": 1}}
    assert command(f"land --day {DAY}") == {"files": 1, "runs": {"complete": 1}}
    assert command(f"ingest --day {DAY} --run-id r --at 2026-03-02T01:00")["rows"] == {
        DAY: 1
    }
    assert command(f"stage --day {DAY} --strict") == {"rows": {DAY: 2}}
    stage_report = command(f"stage --day {DAY} {NEXT_DAY}", NEEDS_ATTENTION)
    assert stage_report == {"rows": {DAY: 2, NEXT_DAY: 0}}
    assert command("quarantine")["pages"] == 0
    assert command("replicate")["rows_written"] == 2
    assert (
        command("replicate --from-snapshot= --full-load false")["action"]
        == "up_to_date"
    )
    assert command("replicate --full-load")["action"] == "full"
    assert [day["action"] for day in command("repair")] == ["kept"]
    assert command("refresh-marts")["partitions"] == [DAY]
    assert command("migrate --add genre:STRING")["added"] == ["genre"]
    assert command("refresh-marts")["partitions"] == [DAY]
    assert to_multiset(lake.serving.read(), "game_title", "run_id", "genre") == {
        ("a", "r", None): 2
    }


def test_partial_load_exits_with_needs_attention(spark, command, lake):
    lake.responses.append(
        responses(
            spark,
            make_run_responses(make_page(1), "{}"),
            make_run_responses(make_page(2), source="slow"),
        )
    )
    report = command("daily --run-id r", NEEDS_ATTENTION)
    assert (report["held_back"], report["serving"]["rows"]) == (1, {DAY: 1})

    write_landing_file(lake, "notes.txt", "stray", NEXT_DAY)
    report = command(f"catch-up --run-id r --day {NEXT_DAY}", NEEDS_ATTENTION)
    assert list(report["bronze"]["refused"]) == [NEXT_DAY]


def test_pipeline_supports_custom_dataset_paths_and_jdbc_target(
    command, lake, tmp_path
):
    write_landing_file(lake, "page=0.json", '{"a":{"sku":"X-1","stock":3}}')
    (tmp_path / "stock.toml").write_text(
        'record = "sku STRING, stock INT"\nkeys = ["sku"]'
    )
    (tmp_path / "database.toml").write_text(
        'url = "jdbc:derby:memory:commands;create=true"'
    )

    command(f"ingest --run-id r --bronze {tmp_path}/raw")
    command(
        f"stage --bronze {tmp_path}/raw --silver {tmp_path}/t --dataset {tmp_path}/stock.toml"
    )
    table_args = f"--source {tmp_path}/t --target database:stock --database {tmp_path}/database.toml"

    assert command(f"replicate {table_args}")["rows"] == {DAY: 1}
    assert [day["action"] for day in command(f"repair {table_args}")] == ["kept"]


def test_queries_run_on_live_lake(spark, command, lake, tmp_path):
    lake.responses.append(
        responses(spark, make_run_responses(make_page(1, publisher="a, b"), "{}"))
    )
    command("daily --run-id r")
    command("stage")

    def run_query(name, *columns):
        output_dir = command(f"query {name} --output {tmp_path}/{name}")["output"]
        return sorted(to_multiset(spark.read.parquet(output_dir), *columns))

    assert run_query("partition_row_counts") == [(DAY, 1, 1, 1)]
    assert run_query("fetch_run_outcomes", "outcome") == [("complete",)]
    assert run_query("ingest_backlog", "unchanged_files") == [(1,)]
    assert run_query("split_company_names", "company") == [("a",), ("b",)]
    plan = run_query("replication_plan", "table_name", "action")
    assert plan == [("bronze_pages", "full"), ("silver_games", "incremental")]


@pytest.mark.parametrize(
    "jobs", [["ingest --run-id r", "stage", "replicate"], ["load --run-id r"]]
)
def test_streaming_jobs_load_landing_files_into_serving_table(command, lake, jobs):
    for page in range(2):
        write_landing_file(lake, f"page={page}.json", make_page(page, 9, ccu=page))
        for job in jobs:
            command(f"stream {job}")
    assert lake.serving.schema == SILVER_SCHEMA
    assert to_multiset(lake.serving.read(), "appid", "ccu") == {
        (0, 0): 1,
        (1, 1): 1,
        (9, 1): 1,
    }
    command(f"stream {'ingest' if len(jobs) == 1 else 'load'} --run-id r", FAILED)


def test_streaming_jobs_process_all_available_data(spark, command, lake, tmp_path):
    lake.responses.append(responses(spark, make_run_responses(make_page(1), "{}")))
    write_landing_file(lake, "page=0000.json", make_page(1))
    lake.silver.overwrite(games(spark, {"price": "2"}, {"price": "1", "dt": NEXT_DAY}))
    command("replicate")

    for job in (
        "ingest --run-id r",
        "stage",
        "fetch-status",
        "fetch-health",
        "replication-delay",
    ):
        command(f"stream {job}")
    command(f"stream replicate --follow batch --target {tmp_path}/mirror")
    for job in ("current-catalog", "price-changes"):
        command(f"stream {job} --rows {lake.silver.path}")

    assert ParquetTable(spark, f"{tmp_path}/mirror").read().count() == 2
    assert (
        KeyedTable(spark, f"{lake.root}/live/current_catalog", ["appid"]).read().count()
        == 1
    )
    tables = [
        "silver_games",
        "fetch_status",
        "fetch_health",
        "replication_delay",
        "price_changes",
    ]
    assert [
        spark.read.parquet(f"{lake.root}/live/{name}").count() for name in tables
    ] == [1] * 5


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("query current_checkpoints", "not a lake"),
        ("replicate", "has no commits"),
        ("replicate --full-load maybe", "true or false"),
        ("replicate --target database:games", "needs --database"),
        ("stage --silver database:games", "can only be a target"),
    ],
)
def test_invalid_usage_fails_with_clear_error_message(command, caplog, line, complaint):
    assert command(line, FAILED) is None
    assert complaint in caplog.text


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        parse_args(["query", "--help"])
    assert set(get_named_queries()) <= set(capsys.readouterr().out.split())


def test_cli_prints_only_report_to_stdout_and_sets_exit_status(lake):
    write_landing_file(lake, "notes.txt", "stray")
    arguments = [
        "ingest",
        "--lake",
        lake.root,
        "--run-id",
        "r",
        "--conf",
        "spark.master=local[2]",
    ]
    result = subprocess.run(
        [sys.executable, "-m", "pagelake", *arguments],
        cwd=Path(pagelake.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
        check=False,
    )
    assert result.returncode == NEEDS_ATTENTION, result.stderr
    assert list(json.loads(result.stdout)["refused"]) == [DAY]
    assert "Refused day" in result.stderr
