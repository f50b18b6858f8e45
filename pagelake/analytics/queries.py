"""Run analytics queries on an export. Each takes a SparkSession and the export directory."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.analytics import (
    companies,
    current,
    facts,
    listings,
    network,
    players,
    publishers,
    sketches,
)
from pagelake.analytics.marts import Marts
from pagelake.analytics.versions import VersionHistory
from pagelake.operators.partitions import (
    repartition_for_write,
    repartition_if_fragmented,
)
from pagelake.operators.records import staged_rows
from pagelake.operators.snapshots import get_valid_snapshots
from pagelake.plans.sandbox import create_sandbox
from pagelake.plans.silver import stage
from pagelake.session import (
    materialize,
    new_scratch_path,
    run_concurrently,
    materialize_to_folder,
)
from pagelake.sources.export import ExportedTable, read_export
from pagelake.sources.merging import KeyedTable
from pagelake.sources.parquet import ParquetTable


def current_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of each game's latest row, then upsert the staged bronze rows into it."""
    table = KeyedTable(spark, new_scratch_path(spark, "current-catalog"), ["appid"])
    current.merge_into_current(table, _read_silver(spark, data_dir), "initial")
    staged = staged_rows(read_export(spark, data_dir, "bronze_pages", spread=True))
    current.merge_into_current(table, materialize(staged), "staged")
    return current.get_merge_actions(table, "staged")


def catalog_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history from all but the last day, then merge that day incrementally."""
    silver = _read_silver(spark, data_dir)
    last_day = F.lit(
        get_valid_snapshots(silver).agg(F.max("day").cast("string")).first()[0]
    )
    history = VersionHistory(spark, new_scratch_path(spark, "version-history"))
    history.extend(silver.where(F.col("dt") < last_day))
    history.extend(silver.where(F.col("dt") == last_day))
    return history.read()


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four marts, stage bronze partitions into silver, then refresh incrementally."""
    lake = create_sandbox(spark, data_dir)
    marts = Marts(spark, f"{lake.root}/marts")
    lake.silver.overwrite(repartition_if_fragmented(_read_silver(spark, data_dir)))
    marts.refresh(lake.silver, lake.checkpoints)
    stage(ExportedTable(spark, data_dir, "bronze_pages", spread=True), lake.silver)
    marts.refresh(lake.silver, lake.checkpoints)

    mart_dfs = {
        "current": marts.current.read(),
        "facts": marts.facts.read(),
        "history": marts.versions.read(),
        "sketches": sketches.estimate_distinct_counts(marts.sketches.read()),
    }
    labelled = [
        df.select(F.lit(mart).alias("mart"), "*") for mart, df in mart_dfs.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)


def catalog_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games added, removed and edited between consecutive snapshots."""
    return listings.detect_daily_changes(_read_silver(spark, data_dir))


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the continuous periods in which each game was listed."""
    return listings.listing_spells(_read_silver(spark, data_dir))


def owner_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count owner band transitions between each game's consecutive snapshots."""
    return listings.owner_band_transitions(_read_silver(spark, data_dir))


def typed_game_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse prices, discounts and owner bands into numbers and write them to a fact table."""
    table = ParquetTable(spark, new_scratch_path(spark, "game-facts"))
    table.overwrite(
        facts.build_typed_facts(repartition_for_write(_read_silver(spark, data_dir)))
    )
    return table.read()


def catalog_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the catalogue by day, owner band and pricing, with all subtotals."""
    return facts.catalog_cube(_read_silver(spark, data_dir))


def daily_player_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank games daily by concurrent players, with the rank change since the previous snapshot."""
    return players.compute_daily_ranks(_read_silver(spark, data_dir))


def player_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each game's daily player count with its moving average over the preceding week."""
    return players.compute_moving_average(_read_silver(spark, data_dir))


def weekly_review_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new reviews per game and week."""
    return players.weekly_review_gains(_read_silver(spark, data_dir))


def discount_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each game's discount periods, with mean player counts for each and the week before."""
    return players.discount_spells(_read_silver(spark, data_dir))


def split_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split developer and publisher lists into individual companies, preserving legal suffixes."""
    return companies.explode_companies(_read_silver(spark, data_dir, spread=True))


def company_dimension(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Write the company dimension and the game-to-company bridge table, and return the dimension.

    Both are written under `folder`, which must be new and defaults to a scratch directory.
    """
    folder = folder or new_scratch_path(spark, "company-dimension")
    tables = companies.build_company_tables(_read_silver(spark, data_dir))
    dimension, _ = run_concurrently(
        spark,
        lambda: materialize_to_folder(tables.companies, f"{folder}/companies"),
        lambda: tables.bridge.write.parquet(f"{folder}/bridge"),
    )
    return dimension


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map company name variants that differ in case, spacing or suffix to one canonical name."""
    return companies.map_canonical_names(_read_silver(spark, data_dir))


def company_name_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of company names that are one edit apart, as candidates for merging."""
    return companies.find_name_typos(_read_silver(spark, data_dir))


def company_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games per developer-publisher pair, with the pair's share of the developer's games."""
    return companies.compute_partnerships(_read_silver(spark, data_dir))


def approx_heavy_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies that appear in at least one percent of all rows."""
    return companies.find_frequent_companies(_read_silver(spark, data_dir))


def publisher_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate games, players and reviews per publisher and day."""
    return publishers.build_daily_rollup(_read_silver(spark, data_dir))


def top_games_per_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publisher's daily top three games by player count."""
    return publishers.get_top_games(_read_silver(spark, data_dir))


def company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components in the graph of companies linked by shared games."""
    return network.find_company_components(_read_silver(spark, data_dir))


def company_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank centrality in the graph of companies linked by shared games."""
    return network.compute_company_pagerank(_read_silver(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate daily, weekly and overall distinct counts."""
    daily_sketches = sketches.build_daily_sketches(_read_silver(spark, data_dir))
    return sketches.estimate_distinct_counts(
        materialize_to_folder(daily_sketches, new_scratch_path(spark, "sketches"))
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and upper quantiles of players, reviews and playtime."""
    return sketches.estimate_metric_quantiles(_read_silver(spark, data_dir))


def _read_silver(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    return read_export(spark, data_dir, "silver_games", spread)
