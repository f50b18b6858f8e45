"""Tests for the size limit on collected partition lists and for conditional repartitioning."""

import pytest

from pagelake.operators import partitions
from pagelake.plans.repair import repair
from tests.support import to_multiset, get_executed_plan


@pytest.fixture
def days(spark, monkeypatch):
    monkeypatch.setattr(partitions, "MAX_PARTITIONS", 3)
    return lambda count: spark.range(20).selectExpr(
        "id", f"CAST(id % {count} AS STRING) AS dt"
    )


def test_list_partitions_returns_all_values_or_raises_over_limit(days):
    assert partitions.list_partitions(days(3)) == ["0", "1", "2"]
    with pytest.raises(ValueError, match="dt has over 3 partition values"):
        partitions.list_partitions(days(4))


def test_repair_over_partition_limit_leaves_target_unchanged(lake, days):
    lake.silver.overwrite(days(4))
    lake.serving.overwrite(days(1))
    with pytest.raises(ValueError, match="partition values"):
        repair(lake.silver, lake.serving)
    assert lake.serving.counts(["0", "1"]) == {"0": 20, "1": 0}


@pytest.mark.parametrize(
    ("day", "is_shuffled"), [("id DIV 25000", False), ("id % 100", True)]
)
def test_repartitions_only_when_output_files_would_be_small(spark, day, is_shuffled):
    input_df = spark.range(0, 50_000, numPartitions=2).selectExpr(
        f"CAST({day} AS STRING) AS dt"
    )
    result_df = partitions.repartition_if_fragmented(input_df)
    assert ("Exchange" in get_executed_plan(result_df)) == is_shuffled
    assert to_multiset(result_df) == to_multiset(input_df)
