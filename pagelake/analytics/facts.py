"""Row-level game facts and an aggregate cube for dashboards."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.functions.numbers import (
    owner_band_bounds,
    percentage,
    valid_count,
    whole_number,
)
from pagelake.operators.skew import join_summary, with_preceding_aggregates
from pagelake.session import materialize

_DIMENSIONS = ["dt", "owners", "pricing"]
_CUBE_KEYS = ["level", *_DIMENSIONS]
_DAY_GROUPING_BIT = 4
_NULL_COUNT_SENTINEL = -1


def build_typed_facts(silver: DataFrame) -> DataFrame:
    """Convert each row's prices, discount, owners and reviews to numeric columns.

    Unparseable values become null and are flagged in `bad_fields` instead of failing the job.
    """
    owners_low, owners_high = owner_band_bounds(F.col("owners"))
    numeric_columns = {
        "price_cents": whole_number(F.col("price")),
        "initial_cents": whole_number(F.col("initialprice")),
        "discount_pct": percentage(F.col("discount")),
        "owners_low": owners_low,
        "owners_high": owners_high,
        "reviews": valid_count(F.col("positive")).cast("long")
        + valid_count(F.col("negative")),
    }
    raw_to_parsed = {
        "owners": "owners_low",
        "price": "price_cents",
        "initialprice": "initial_cents",
        "discount": "discount_pct",
    }
    bad_fields = [
        F.when(F.isnotnull(raw) & F.isnull(parsed), raw)
        for raw, parsed in raw_to_parsed.items()
    ]
    return silver.withColumns(numeric_columns).select(
        "dt",
        "appid",
        *numeric_columns,
        F.try_divide("positive", "reviews").alias("positive_share"),
        F.concat_ws(",", *bad_fields).alias("bad_fields"),
    )


def catalog_cube(silver: DataFrame) -> DataFrame:
    """Aggregate row, game and player counts by day, owner band and pricing, with all subtotals.

    `level` is a bitmask of the rolled-up dimensions: 4 for day, 2 for band and 1 for pricing. All
    metrics are exact, and no cell, including the grand total, is shuffled to a single task.
    """
    pricing = (
        F.when(F.col("price").rlike(r"^0+\z"), "free")
        .when(F.col("price").rlike(r"^[0-9]+\z"), "paid")
        .otherwise("unknown")
    )
    df = silver.withColumns(
        {"pricing": pricing, "ccu": F.greatest("ccu", F.lit(_NULL_COUNT_SENTINEL))}
    )
    cube = join_summary(_aggregate_player_stats(df), _count_games(df), _CUBE_KEYS)
    return cube.select(*_CUBE_KEYS, "row_count", "games", "ccu_sum", "ccu_median")


def _count_games(df: DataFrame) -> DataFrame:
    """Count games per cube cell.

    Each game has one row per day, so only cells that span days need a distinct count.
    """
    per_day = (
        df.groupBy(*_DIMENSIONS)
        .agg(F.count("appid").alias("games"))
        .groupingSets(
            [["dt", *subset] for subset in _power_set(["owners", "pricing"])],
            *_DIMENSIONS,
        )
        .agg(F.grouping_id().cast("int").alias("level"), F.sum("games").alias("games"))
    )
    all_days = (
        df.select("owners", "pricing", "appid")
        .distinct()
        .cube("owners", "pricing")
        .agg(
            (F.grouping_id() + _DAY_GROUPING_BIT).cast("int").alias("level"),
            F.count_distinct("appid").alias("games"),
        )
    )
    return per_day.unionByName(all_days, allowMissingColumns=True)


def _aggregate_player_stats(df: DataFrame) -> DataFrame:
    """Compute each cube cell's row count, `ccu` sum and `ccu` median from a histogram."""
    ccu, count = F.col("ccu"), F.col("count")
    histogram = materialize(
        df.groupBy("ccu", *_DIMENSIONS)
        .count()
        .groupingSets(
            [["ccu", *subset] for subset in _power_set(_DIMENSIONS)],
            "ccu",
            *_DIMENSIONS,
        )
        .agg(F.grouping_id().cast("int").alias("level"), F.sum(count).alias("count"))
    )
    valid_frequency = F.when(ccu >= 0, count).otherwise(0)
    cell_counts = histogram.groupBy(*_CUBE_KEYS).agg(
        F.sum(valid_frequency).alias("values")
    )
    ranked = with_preceding_aggregates(
        histogram, _CUBE_KEYS, ccu, below=(F.sum, valid_frequency)
    ).fillna({"below": 0})
    # A value contributes to the median if at most half the values are below it and at most half above.
    num_below = F.col("below")
    num_values = F.col("values")
    is_median = (
        (ccu >= 0)
        & (2 * num_below <= num_values)
        & (2 * (num_below + count) >= num_values)
    )
    return (
        join_summary(ranked, cell_counts, _CUBE_KEYS)
        .groupBy(*_CUBE_KEYS)
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(valid_count(ccu) * count).alias("ccu_sum"),
            F.avg(F.when(is_median, ccu)).alias("ccu_median"),
        )
    )


def _power_set(names: list[str]) -> list[tuple[str, ...]]:
    return [
        subset for size in range(len(names) + 1) for subset in combinations(names, size)
    ]
