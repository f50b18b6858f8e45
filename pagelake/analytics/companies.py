"""Company tables and reports derived from the catalogue's developer and publisher lists.

A game's company lists repeat across daily snapshots, so where possible identical lists are grouped
before they are split.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake.functions.companies import (
    company_match_key,
    distinct_companies,
    split_companies,
)
from pagelake.operators.similarity import find_one_edit_pairs
from pagelake.operators.skew import join_summary
from pagelake.operators.snapshots import get_valid_snapshots
from pagelake.session import materialize

ROLES = ["developer", "publisher"]


class CompanyTables(NamedTuple):
    """The company dimension (one row per company) and its (`appid`, `role`, `company`) bridge."""

    companies: DataFrame
    bridge: DataFrame


def explode_companies(silver: DataFrame) -> DataFrame:
    """Explode the company lists into one row per name, with its `role` and list `position`."""
    return silver.unpivot(["dt", "appid"], ROLES, "role", "names").select(
        "dt",
        "appid",
        "role",
        F.posexplode(split_companies(F.col("names"))).alias("position", "company"),
    )


def build_company_tables(silver: DataFrame) -> CompanyTables:
    """Build the company dimension, with game counts by role, and its bridge table."""
    is_developer = F.array_contains("developers", F.col("company"))
    is_publisher = F.array_contains("publishers", F.col("company"))
    company_games = materialize(
        _get_company_lists(silver)
        .withColumn("company", F.explode(F.array_union("developers", "publishers")))
        .groupBy("company", "appid")
        .agg(
            F.bool_or(is_developer).alias("developer"),
            F.bool_or(is_publisher).alias("publisher"),
            F.bool_or(is_developer & is_publisher).alias("self_published"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )
    companies = company_games.groupBy("company").agg(
        F.count("*").alias("games"),
        F.count_if("developer").alias("games_developed"),
        F.count_if("publisher").alias("games_published"),
        F.count_if("self_published").alias("games_self_published"),
        *_date_range_aggregates(),
    )
    roles = company_games.unpivot(["appid", "company"], ROLES, "role", "has_role")
    return CompanyTables(
        companies, roles.where("has_role").select("appid", "role", "company")
    )


def compute_partnerships(silver: DataFrame) -> DataFrame:
    """Count games per developer-publisher pair, with the pair's share of the developer's games."""
    developers = materialize(
        _get_company_lists(silver).withColumn(
            "developer", F.explode_outer("developers")
        )
    )
    developer_totals = developers.groupBy("developer").agg(
        F.count_distinct("appid").alias("portfolio")
    )
    pairs = (
        developers.withColumn("publisher", F.explode("publishers"))
        .where(F.col("developer") != F.col("publisher"))
        .groupBy(*ROLES)
        .agg(F.count_distinct("appid").alias("games"), *_date_range_aggregates())
    )
    return (
        join_summary(pairs, developer_totals, ["developer"])
        .withColumn("developer_share", F.col("games") / F.col("portfolio"))
        .drop("portfolio")
    )


def map_canonical_names(silver: DataFrame) -> DataFrame:
    """Map each spelling of a company to its canonical name, the spelling with the most games."""
    names = materialize(
        _count_games_per_company(silver).withColumn(
            "match_key", company_match_key(F.col("company"))
        )
    )
    canonical_names = names.groupBy("match_key").agg(
        F.min(F.struct(-F.col("games"), "company"))["company"].alias("preferred_name"),
        F.count("*").alias("spellings"),
    )
    return join_summary(names, canonical_names, ["match_key"])


def find_name_typos(silver: DataFrame) -> DataFrame:
    """Find pairs of company names that are one edit apart, with the game count for each name."""
    return find_one_edit_pairs(
        materialize(_count_games_per_company(silver)), "company"
    ).select(
        F.col("a.company").alias("company_a"),
        F.col("b.company").alias("company_b"),
        F.col("a.games").alias("games_a"),
        F.col("b.games").alias("games_b"),
    )


def find_frequent_companies(silver: DataFrame, percent: float = 1) -> DataFrame:
    """Find companies that appear in at least `percent` of all rows (hot keys in a company join).

    Pre-aggregating identical lists makes counting cheap enough that `estimate` is an exact count.
    """
    total_rows = silver.agg(F.count("*")).scalar()
    return (
        silver.groupBy(*ROLES)
        .count()
        .select(F.explode(distinct_companies(*ROLES)).alias("company"), "count")
        .groupBy("company")
        .agg(F.sum("count").alias("estimate"))
        .where(F.col("estimate") * 100 >= total_rows * percent)
    )


def _get_company_lists(silver: DataFrame) -> DataFrame:
    """Return each game's distinct developer/publisher list pairs as arrays, with date ranges."""
    return (
        get_valid_snapshots(silver)
        .groupBy("appid", *ROLES)
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
        .withColumns({f"{role}s": distinct_companies(role) for role in ROLES})
        .drop(*ROLES)
    )


def _date_range_aggregates() -> list[Column]:
    return [
        F.min("first_day").cast("string").alias("first_dt"),
        F.max("last_day").cast("string").alias("last_dt"),
    ]


def _count_games_per_company(silver: DataFrame) -> DataFrame:
    return (
        silver.select("appid", *ROLES)
        .distinct()
        .select("appid", F.explode(distinct_companies(*ROLES)).alias("company"))
        .groupBy("company")
        .agg(F.count_distinct("appid").alias("games"))
    )
