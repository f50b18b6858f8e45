"""Daily metrics per publisher. A game is fully attributed to each of its publishers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagelake.functions.companies import distinct_companies
from pagelake.operators.snapshots import get_valid_snapshots


def build_daily_rollup(silver: DataFrame) -> DataFrame:
    """Aggregate games, players, reviews and share of total players per company and day."""
    snapshots = get_valid_snapshots(silver)
    metrics = {"players": "ccu", "positive": "positive", "negative": "negative"}
    sums = {
        name: F.sum(F.greatest(column, F.lit(0))) for name, column in metrics.items()
    }
    # Small enough to broadcast: one row per calendar day.
    daily_totals = F.broadcast(
        snapshots.groupBy("dt").agg(sums["players"].alias("all_players"))
    )
    return (
        snapshots.groupBy("dt", "publisher")
        .agg(
            F.count("*").alias("games"),
            *[total.alias(name) for name, total in sums.items()],
        )
        .withColumn("company", F.explode(distinct_companies("publisher")))
        .groupBy("dt", "company")
        .agg(*[F.sum(name).alias(name) for name in ("games", *metrics)])
        .join(daily_totals, "dt")
        .withColumn("player_share", F.try_divide("players", "all_players"))
        .drop("all_players")
    )


def get_top_games(silver: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each company's daily top games by player count, breaking ties by lowest `appid`.

    A company's top games must also be top games of their publisher lists, so only those rows are
    exploded. Spark applies both limits per task before shuffling, which reduces skew from large
    publishers.
    """

    def filter_top_n(df: DataFrame, group_column: str) -> DataFrame:
        window = Window.partitionBy(group_column, "day").orderBy(F.desc("ccu"), "appid")
        ranked = df.withColumn("place", F.row_number().over(window))
        return ranked.where(F.col("place") <= top_n)

    candidates = filter_top_n(
        get_valid_snapshots(silver).where(F.col("ccu") >= 0), "publisher"
    )
    exploded = candidates.withColumn(
        "company", F.explode(distinct_companies("publisher"))
    )
    return filter_top_n(exploded, "company").select(
        "dt", "company", "place", "appid", "game_title", "ccu"
    )
