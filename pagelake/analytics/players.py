"""Per-game trends in players, reviews and discounts. Negative counts are treated as missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.functions.numbers import percentage, valid_count
from pagelake.operators.skew import join_summary, with_preceding_aggregates
from pagelake.operators.snapshots import (
    get_valid_snapshots,
    trailing_days_window,
    game_window,
    game_day_number_window,
    with_snapshot_calendar,
)

DAYS_PER_WEEK = 7


def compute_daily_ranks(silver: DataFrame) -> DataFrame:
    """Rank games by player count on each day, with the rank change since the previous snapshot.

    Ranks are computed from a daily histogram of player counts, so no task sorts a whole day's rows.
    """
    snapshots = (
        get_valid_snapshots(silver)
        .where(F.col("ccu") >= 0)
        .select("day", "appid", "ccu")
    )
    ranks = with_preceding_aggregates(
        snapshots.groupBy("day", "ccu").count(),
        ["day"],
        -F.col("ccu"),
        ahead=(F.sum, F.col("count")),
    ).select("day", "ccu", (F.coalesce("ahead", F.lit(0)) + 1).alias("player_rank"))

    window = game_window()
    was_ranked = F.lag("day").over(window) == F.col("previous_day")
    return (
        join_summary(with_snapshot_calendar(snapshots), ranks, ["day", "ccu"])
        .select(
            F.col("day").cast("string").alias("dt"),
            "appid",
            "ccu",
            "player_rank",
            F.when(was_ranked, F.lag("player_rank").over(window)).alias(
                "previous_rank"
            ),
        )
        .withColumn("places_gained", F.col("previous_rank") - F.col("player_rank"))
    )


def compute_moving_average(
    silver: DataFrame, window_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Compare each game's daily player count with its mean and peak over the preceding days."""
    window = trailing_days_window(window_days)
    return (
        get_valid_snapshots(silver)
        .where(F.col("ccu") >= 0)
        .select(
            "appid",
            "dt",
            "ccu",
            F.count("ccu").over(window).alias("history_days"),
            F.avg("ccu").over(window).alias("history_mean"),
            F.max("ccu").over(window).alias("history_peak"),
        )
        .withColumn("ratio", F.try_divide("ccu", "history_mean"))
    )


def weekly_review_gains(silver: DataFrame) -> DataFrame:
    """Compute new reviews per game and week from cumulative totals; `falls` counts decreases."""
    deltas = {
        f"{column}_gain": F.col(column) - F.lag(column).over(game_window())
        for column in ("positive", "negative")
    }
    return (
        get_valid_snapshots(silver)
        .where((F.col("positive") >= 0) & (F.col("negative") >= 0))
        .withColumns(deltas)
        .dropna(subset=list(deltas))
        .groupBy("appid", F.trunc("day", "week").alias("week_start"))
        .agg(
            F.count("*").alias("steps"),
            *[F.sum(name).alias(name) for name in deltas],
            F.count_if(F.least(*deltas) < 0).alias("falls"),
        )
    )


def discount_spells(silver: DataFrame) -> DataFrame:
    """Find each game's discount periods, with mean player counts for each and the week before."""
    discount_pct = F.when(F.length("discount") <= 3, percentage(F.col("discount")))
    is_full_price = F.col("percent") == 0
    return (
        get_valid_snapshots(silver)
        .withColumns(
            {
                "percent": F.coalesce(discount_pct, F.lit(0)),
                "ccu": valid_count(F.col("ccu")),
            }
        )
        .withColumns(
            {
                "spell": F.count_if(is_full_price).over(game_day_number_window()),
                "usual_ccu": F.avg(F.when(is_full_price, F.col("ccu"))).over(
                    trailing_days_window(DAYS_PER_WEEK)
                ),
            }
        )
        .where(~is_full_price)
        .groupBy("appid", "spell")
        .agg(
            F.min("day").cast("string").alias("first_dt"),
            F.max("day").cast("string").alias("last_dt"),
            F.count("*").alias("days"),
            F.max("percent").alias("max_discount"),
            F.avg("ccu").alias("mean_ccu"),
            F.min_by("usual_ccu", "day").alias("mean_ccu_before"),
        )
        .drop("spell")
    )
