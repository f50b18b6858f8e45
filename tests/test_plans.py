"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from pagelake.operators.records import staged_rows
from pagelake.operators.skew import join_summary
from pagelake.plans.land import land
from pagelake.registry import get_named_queries
from pagelake.sources.export import read_export
from pagelake.sources.lake import Lake
from tests.builders import DAY, NEXT_DAY, write_landing_file
from tests.support import to_multiset, get_executed_plan

REPORTS = [
    "catalog_cube",
    "catalog_daily_changes",
    "company_name_typos",
    "daily_player_ranks",
    "fetch_pacing",
    "fetch_run_outcomes",
    "landing_gaps_and_stale_pages",
    "parse_page_records",
    "publisher_daily_rollup",
    "record_schema_drift",
    "replication_lag",
    "replication_plan",
    "serving_drift",
    "split_company_names",
]


@pytest.fixture
def plan_of(spark, data_root):
    return lambda name: get_executed_plan(
        get_named_queries()[name](spark, str(data_root / "sf0.001"))
    )


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange (hash|range)partitioning", plan))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_in_jvm_and_use_equi_joins(plan_of, name):
    forbidden_pattern = r"Python|Arrow|Cartesian|NestedLoop|collect_list|collect_set"
    assert re.findall(forbidden_pattern, plan_of(name)) == []


def test_staging_partially_deduplicates_before_single_shuffle(spark, typical_export):
    plan = get_executed_plan(
        staged_rows(read_export(spark, typical_export, "bronze_pages"))
    )
    assert count_shuffles(plan) == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "player_moving_average",
        "weekly_review_gains",
        "discount_spells",
        "listing_spells",
    ],
)
def test_game_time_series_queries_use_single_shuffle(plan_of, name):
    assert count_shuffles(plan_of(name)) == 1


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("player_moving_average")
    assert "ReadSchema: struct<appid:bigint,ccu:int,dt:string>" in plan
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(appid\)", plan)
    assert "payload" not in plan_of("fetch_pacing")


def test_response_payloads_are_scanned_once_and_never_shuffled(plan_of):
    plan = plan_of("fetch_run_outcomes")
    assert len(re.findall(r"FileScan.*payload#", plan)) == 1
    assert not re.search(r"(Exchange|Aggregate).*payload#", plan)


@pytest.mark.parametrize("days", [[DAY], [DAY, DAY, "absent"], [DAY, *"abcd"]])
def test_landing_lists_only_requested_days(spark, tmp_path, days):
    lake = Lake.under(spark, str(tmp_path / "{odd,root/}[1]"))
    for day in (DAY, NEXT_DAY):
        write_landing_file(lake, "page=0000.json", "{}", day)
    assert len(lake.landing.day_files(days).inputFiles()) == 1
    assert lake.landing.day_files(["absent"]).isEmpty()


def test_join_summary_uses_skew_join_when_summary_cannot_be_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.shuffle.partitions", 32)
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("key")
    skewed_df = session.range(0, 90_000, numPartitions=6).select("id", key)

    plan = get_executed_plan(
        join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    )

    assert "skew=true" in plan


def test_schema_drift_does_not_shuffle_payloads(plan_of):
    assert not re.search(
        r"(Exchange|Aggregate).*payload#", plan_of("record_schema_drift")
    )


def test_replication_lag_aggregates_only_files_of_pending_commits(plan_of):
    parts = re.split(r"Aggregate\(keys=\[[^]]*data_file", plan_of("replication_lag"))
    assert len(parts) > 1
    assert "LeftSemi" in parts[-1]


def test_land_shuffles_only_selected_payloads(spark, lake, typical_export, monkeypatch):
    plans = []
    monkeypatch.setattr(
        lake.landing, "write", lambda df: plans.append(get_executed_plan(df)) or 0
    )
    land(read_export(spark, typical_export, "api_responses"), lake.landing, lake.runs)
    assert count_shuffles(plans[0]) == 1
    assert re.search(
        r"Exchange hash.*LeftSemi.*Filter [^\n]*http_status", plans[0], re.DOTALL
    )


def test_single_source_is_listed_in_parallel_without_reading_file_contents(spark, lake):
    for day in range(40):
        write_landing_file(lake, "page=0000.json", "{}", f"day-{day}")
    assert len(to_multiset(lake.landing.listing().select(F.spark_partition_id()))) > 1
    name_check_df = get_named_queries()["landing_name_check"](spark, lake.root)
    assert "content" not in get_executed_plan(name_check_df)
    assert to_multiset(name_check_df, "verdict") == {("ok",): 40}
