"""Tests for adding a column to silver and serving without rewriting days missing from bronze."""

import uuid

import pytest
from pyspark.sql.types import StructType

from pagelake.plans.migrate import migrate
from pagelake.plans.replicate import replicate
from pagelake.plans.silver import stage
from pagelake.sources.catalog import NamedParquetTable
from tests.builders import DAY, NEXT_DAY, THIRD_DAY, bronze_pages, games, make_page
from tests.support import to_multiset, rows


@pytest.fixture(params=["by_path", "by_name"])
def silver(request, spark, lake):
    if request.param == "by_path":
        return lake.silver
    return NamedParquetTable(spark, f"games_{uuid.uuid4().hex}", lake.silver.path)


def test_added_column_is_backfilled_from_bronze_and_populated_by_later_loads(
    spark, lake, silver
):
    silver.overwrite(games(spark, {"dt": DAY}, {"dt": NEXT_DAY, "appid": 7}))
    replicate(silver, lake.serving, lake.checkpoints)
    lake.bronze.overwrite(
        bronze_pages(spark, {"dt": NEXT_DAY, "payload": make_page(1, genre=" RPG")})
    )
    unchanged_files = {
        *lake.silver.read([DAY]).inputFiles(),
        *lake.serving.read([DAY]).inputFiles(),
    }

    migrate_args = lake.bronze, silver, lake.serving, lake.checkpoints
    for added in (["genre"], []):
        report = migrate(*migrate_args, StructType.fromDDL("genre STRING"))
        assert (report.added, report.rows, report.serving.rows) == (
            added,
            *[{NEXT_DAY: 1}] * 2,
        )
        assert to_multiset(lake.serving.read(), "dt", "genre") == rows(
            (DAY, None), (NEXT_DAY, " RPG")
        )
        assert to_multiset(lake.serving.read()) == to_multiset(silver.read())
    assert unchanged_files < {
        *silver.read().inputFiles(),
        *lake.serving.read().inputFiles(),
    }

    lake.bronze.overwrite(
        bronze_pages(spark, {"dt": THIRD_DAY, "payload": make_page(1, genre=5)})
    )
    stage(lake.bronze, silver, [THIRD_DAY])
    assert to_multiset(silver.read([THIRD_DAY]), "genre") == rows(("5",))
    with pytest.raises(ValueError, match="already has the column genre:string"):
        migrate(*migrate_args, StructType.fromDDL("genre INT"))


def test_registering_table_preserves_existing_rows_at_its_path(spark, lake, silver):
    lake.silver.overwrite(games(spark, {"dt": DAY}, {"dt": THIRD_DAY}))
    silver.replace(games(spark, {"dt": NEXT_DAY}), [NEXT_DAY, THIRD_DAY])
    assert silver.partitions() == lake.silver.partitions() == [DAY, NEXT_DAY]
