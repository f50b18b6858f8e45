"""Change detection between consecutive catalogue snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake.functions.numbers import owner_band
from pagelake.operators.skew import join_summary
from pagelake.operators.snapshots import (
    get_valid_snapshots,
    game_window,
    with_snapshot_calendar,
)
from pagelake.session import materialize

EDITABLE_COLUMNS = [
    "game_title",
    "developer",
    "publisher",
    "owners",
    "price",
    "initialprice",
    "discount",
]


def detect_daily_changes(silver: DataFrame) -> DataFrame:
    """Build a change feed of games `added`, `removed` or `edited` since the previous snapshot.

    Using lag and lead over a per-game window takes one shuffle, whereas joining each snapshot to
    the next would take two.
    """
    window = game_window()
    day = F.col("day")
    previous_day = F.col("previous_day")
    next_day = F.col("next_day")
    changed_columns = F.concat_ws(
        ",",
        *[
            F.when(~F.col(name).eqNullSafe(F.lag(name).over(window)), name)
            for name in EDITABLE_COLUMNS
        ],
    )
    flagged = with_snapshot_calendar(get_valid_snapshots(silver)).withColumns(
        {
            "added": ~F.lag(day).over(window).eqNullSafe(previous_day),
            "removed": ~F.lead(day).over(window).eqNullSafe(next_day),
            "edits": F.when(previous_day.isNotNull(), changed_columns),
        }
    )

    def build_event(
        change_type: str, dt: Column, previous_dt: Column, edits: Column | None = None
    ) -> Column:
        return F.struct(
            dt.cast("string").alias("dt"),
            previous_dt.cast("string").alias("previous_dt"),
            F.lit(change_type).alias("change"),
            F.lit(edits).cast("string").alias("changed_columns"),
        )

    upsert_event = F.when(F.col("added"), build_event("added", day, previous_day)).when(
        F.col("edits") != "", build_event("edited", day, previous_day, F.col("edits"))
    )
    delete_event = F.when(F.col("removed"), build_event("removed", next_day, day))
    return (
        flagged.select("appid", F.inline(F.array(upsert_event, delete_event)))
        .where(F.col("change").isNotNull())
        .select("dt", "appid", "previous_dt", "change", "changed_columns")
    )


def listing_spells(silver: DataFrame) -> DataFrame:
    """Find the periods of consecutive snapshots in which each game was listed."""
    snapshots_missed = F.col("snapshot_no") - F.row_number().over(game_window())
    return (
        with_snapshot_calendar(get_valid_snapshots(silver))
        .withColumn("spell", snapshots_missed)
        .groupBy("appid", "spell")
        .agg(
            F.min("day").cast("string").alias("first_dt"),
            F.max("day").cast("string").alias("last_dt"),
            F.count("*").alias("days"),
            F.bool_or(F.col("next_day").isNull()).alias("ongoing"),
        )
        .drop("spell")
    )


def owner_band_transitions(silver: DataFrame) -> DataFrame:
    """Count owner band transitions between each game's snapshots, including self-transitions."""
    transitions = materialize(
        get_valid_snapshots(silver)
        .where(owner_band(F.col("owners")).isNotNull())
        .withColumn("from_band", F.lag("owners").over(game_window()))
        .where(F.col("from_band").isNotNull())
        .groupBy("appid", "from_band", F.col("owners").alias("to_band"))
        .count()
        .groupBy("from_band", "to_band")
        .agg(F.sum("count").alias("steps"), F.count("*").alias("games"))
    )
    totals = transitions.groupBy("from_band").agg(F.sum("steps").alias("all_steps"))
    return (
        join_summary(transitions, totals, ["from_band"])
        .withColumn("share", F.col("steps") / F.col("all_steps"))
        .drop("all_steps")
    )
