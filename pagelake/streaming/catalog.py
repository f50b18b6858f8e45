"""Streaming jobs that track catalogue state and price changes from game snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pagelake.functions.numbers import whole_number
from pagelake.operators.snapshots import get_valid_snapshots, game_window
from pagelake.schemas import DATE, LONG, columns
from pagelake.session import create_literal_df, materialize, run_concurrently
from pagelake.sources.merging import KeyedTable, keep_latest_rule
from pagelake.sources.parquet import StreamingSinkTable
from pagelake.streaming.runner import for_each_batch

TRACKED_COLUMNS = ("game_title", "publisher", "price", "ccu")

_PRICE_SCHEMA = columns(day=DATE, price=LONG, lowest=LONG)
_PRICE_STATE_SCHEMA = columns(
    appid=LONG, batch_id=LONG, before=_PRICE_SCHEMA, after=_PRICE_SCHEMA
)


def track_games(
    snapshots: DataFrame, games_table: KeyedTable, checkpoint_location: str
) -> DataStreamWriter:
    """Maintain a table of each game's latest state and peak player count.

    Every aggregate is a minimum, maximum or count, so snapshots may arrive out of order.
    """
    latest = F.struct("day", *TRACKED_COLUMNS)
    peak = F.when(
        F.col("ccu") >= 0, F.struct((-F.col("ccu")).alias("rank"), "day", "ccu")
    )
    game_states = (
        get_valid_snapshots(snapshots)
        .groupBy("appid")
        .agg(
            F.min("day").alias("first_day"),
            F.count("*").alias("days_seen"),
            F.max(latest).alias("latest"),
            F.min(peak).alias("peak"),
        )
        .select(
            "appid",
            F.col("first_day").cast("string").alias("first_dt"),
            F.col("latest.day").cast("string").alias("last_dt"),
            "days_seen",
            *[f"latest.{name}" for name in TRACKED_COLUMNS],
            F.col("peak.ccu").alias("peak_ccu"),
            F.col("peak.day").cast("string").alias("peak_dt"),
        )
    )
    games_table.create(game_states.schema)
    merge_rule = keep_latest_rule(games_table.keys, ["days_seen"])
    writer = for_each_batch(
        game_states,
        checkpoint_location,
        lambda batch, _: games_table.merge(batch, merge_rule),
    )
    return writer.outputMode("update")


def track_price_changes(
    snapshots: DataFrame,
    events_table: StreamingSinkTable,
    checkpoint_root: str,
    num_buckets: int | None = None,
) -> DataStreamWriter:
    """Append an event for each change in a game's price. Snapshots must arrive in date order.

    Each game's latest and lowest prices are stored in a `KeyedTable` with `num_buckets` buckets,
    as of both before and after the last batch containing that game. A retried batch therefore
    starts from the same state and emits the same events. Only games in the batch are processed.
    """
    prices = (
        get_valid_snapshots(snapshots)
        .select("appid", "day", whole_number(F.col("price")).alias("price"))
        .where(F.col("price").isNotNull())
        .withColumns({"lowest": F.col("price"), "is_carried": F.lit(False)})
    )
    state_table = KeyedTable(
        events_table.spark, f"{checkpoint_root}/prices", ["appid"], num_buckets
    )
    state_table.create(_PRICE_STATE_SCHEMA)
    events_table.create(
        _detect_price_changes(
            _with_price_history(
                create_literal_df(events_table.spark, [], prices.schema)
            )
        ).schema
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        prior_state = F.when(F.col("batch_id") == batch_id, F.col("before")).otherwise(
            F.col("after")
        )
        prior_prices = (
            state_table.read()
            .join(batch, "appid", "left_semi")
            .select(
                "appid", F.inline(F.array_compact(F.array(prior_state))), F.lit(True)
            )
        )
        price_history = materialize(_with_price_history(batch.union(prior_prices)))
        price_state = F.struct(*_PRICE_SCHEMA.names)
        state_updates = price_history.groupBy("appid").agg(
            F.lit(batch_id).cast(LONG).alias("batch_id"),
            F.max(F.when(F.col("is_carried"), price_state)).alias("before"),
            F.max(price_state).withField("lowest", F.min("lowest")).alias("after"),
        )
        run_concurrently(
            events_table.spark,
            lambda: events_table.append_batch(
                _detect_price_changes(price_history), batch_id
            ),
            lambda: state_table.merge(state_updates),
        )

    return for_each_batch(prices, f"{checkpoint_root}/stream", process_batch)


def _with_price_history(prices: DataFrame) -> DataFrame:
    window = game_window()
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return prices.withColumns(
        {
            "previous_day": F.lag("day").over(window),
            "old_price": F.lag("price").over(window),
            "lowest_before": F.min("lowest").over(preceding_window),
        }
    )


def _detect_price_changes(price_history: DataFrame) -> DataFrame:
    return price_history.where(F.col("old_price") != F.col("price")).select(
        "appid",
        F.col("day").cast("string").alias("dt"),
        F.col("previous_day").cast("string").alias("previous_dt"),
        "old_price",
        F.col("price").alias("new_price"),
        (F.col("price") < F.col("lowest_before")).alias("new_low"),
    )
