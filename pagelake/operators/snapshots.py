"""Query the silver table as a time series of daily snapshots per game.

A game has at most one row per day, so a per-game window is bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pagelake.functions.days import calendar_date
from pagelake.operators.latest import get_latest_per_key
from pagelake.schemas import DATE, INT, columns
from pagelake.session import create_literal_df, materialize


def has_valid_snapshot_key() -> Column:
    """Return whether a row has a non-null `appid` and a valid date."""
    return F.col("appid").isNotNull() & calendar_date(F.col("dt")).isNotNull()


def get_valid_snapshots(silver: DataFrame) -> DataFrame:
    """Return the rows with a valid snapshot key, adding the parsed date as `day`."""
    return silver.where(has_valid_snapshot_key()).withColumn(
        "day", F.col("dt").try_cast("date")
    )


def get_latest_snapshots(silver: DataFrame) -> DataFrame:
    """Return the latest valid snapshot row for each game.

    Each game's latest day is computed from the keys alone, so only its rows for that day are sorted.
    Rows in the latest snapshot need no join; only games missing from it are looked up. The input is
    scanned three times, so materialize it first if it is expensive to compute.
    """
    snapshots = get_valid_snapshots(silver)
    day = F.col("day")
    last_seen = materialize(snapshots.groupBy("appid").agg(F.max(day).alias("day")))
    latest_day = F.lit(last_seen.agg(F.max(day).cast("string")).first()[0]).cast("date")
    missing_games = materialize(last_seen.where(day < latest_day))
    missing_game_rows = snapshots.where(day < latest_day).join(
        missing_games, ["appid", "day"], "left_semi"
    )
    latest_rows = snapshots.where(day == latest_day).unionByName(missing_game_rows)
    # Only duplicates remain to be removed, which does not justify a sort before the shuffle.
    return get_latest_per_key(latest_rows.repartition("appid"), ["appid"], ["day"])


def game_window() -> WindowSpec:
    """Return a window partitioned by game and ordered by day."""
    # Chained windows share a single sort only if they are ordered by a plain column.
    return Window.partitionBy("appid").orderBy("day")


def game_day_number_window() -> WindowSpec:
    """Like `game_window`, but by day number, to share a sort with `trailing_days_window` in one select."""
    return Window.partitionBy("appid").orderBy(F.unix_date("day"))


def trailing_days_window(most: int, least: int = 1) -> WindowSpec:
    """Return a per-game window from `most` to `least` calendar days before the current row."""
    return game_day_number_window().rangeBetween(-most, -least)


def with_snapshot_calendar(rows: DataFrame) -> DataFrame:
    """Add `snapshot_no`, `previous_day` and `next_day` based on each row's `day`.

    Only days that have rows count as snapshots. There is at most one per calendar day, which
    bounds the size of the broadcast.
    """
    days = [day for (day,) in rows.select("day").distinct().collect()]
    padded_days = [None, *sorted(days), None]
    calendar = create_literal_df(
        rows.sparkSession,
        [(index, *padded_days[index : index + 3]) for index in range(len(days))],
        columns(snapshot_no=INT, previous_day=DATE, day=DATE, next_day=DATE),
    )
    return rows.join(F.broadcast(calendar), "day")
