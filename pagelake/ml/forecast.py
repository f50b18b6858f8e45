"""Forecast each game's concurrent players from its history."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake.operators.snapshots import (
    get_valid_snapshots,
    trailing_days_window,
    game_day_number_window,
)
from pagelake.session import materialize

_MAX_PLAYERS = 2**31 - 1


class ForecastErrors(NamedTuple):
    """Root mean square errors on `ln(1 + players)`; None if nothing was forecast."""

    model: float | None
    last_value: float | None


def backtest_latest_day(silver: DataFrame) -> DataFrame:
    """Train on all earlier days and forecast the latest day for every game with history.

    A single linear model is fitted across all games on log-transformed counts. It captures
    mean reversion from a game's last value and day-of-week effects.
    """
    snapshots = get_valid_snapshots(silver).where(F.col("ccu") >= 0)
    is_latest = F.col("day") == F.lit(snapshots.agg(F.max("day")).first()[0])
    examples = materialize(_with_lag_features(snapshots))
    train_df = _with_features(examples.where(~is_latest))
    test_df = _with_features(examples.where(is_latest))

    if train_df.isEmpty():
        forecasts = test_df.withColumn("prediction", F.log1p("last_ccu"))
    else:
        regression = LinearRegression(labelCol="level", solver="normal", regParam=1e-4)
        forecasts = regression.fit(train_df).transform(test_df)
    predicted_ccu = F.least(
        F.greatest(F.expm1("prediction"), F.lit(0.0)), F.lit(_MAX_PLAYERS)
    )
    return forecasts.select(
        "appid",
        F.col("ccu").alias("actual_ccu"),
        "last_ccu",
        predicted_ccu.alias("predicted_ccu"),
    )


def compute_forecast_errors(backtest: DataFrame) -> ForecastErrors:
    """Compute the log-scale RMSE of the model and of a naive last-value baseline."""

    def rmsle(column: str) -> Column:
        return F.sqrt(F.avg((F.log1p(column) - F.log1p("actual_ccu")) ** 2))

    return ForecastErrors(
        *backtest.agg(rmsle("predicted_ccu"), rmsle("last_ccu")).first()
    )


def _with_lag_features(snapshots: DataFrame) -> DataFrame:
    """Add lag and moving-average features from prior days, dropping each game's first row."""
    return (
        snapshots.withColumn("level", F.log1p("ccu"))
        .select(
            "appid",
            "day",
            "ccu",
            "level",
            F.lag("ccu").over(game_day_number_window()).alias("last_ccu"),
            F.avg("level").over(trailing_days_window(7, least=7)).alias("week_ago"),
            F.avg("level").over(trailing_days_window(7)).alias("last_week"),
            F.avg("level").over(trailing_days_window(28)).alias("last_month"),
        )
        .where(F.col("last_ccu").isNotNull())
    )


def _with_features(examples: DataFrame) -> DataFrame:
    last_level = F.log1p("last_ccu")
    month_avg = F.coalesce("last_month", last_level)
    week_avg = F.coalesce("last_week", month_avg)
    # Inactive games have no weekly seasonality, so scale the weekday features by activity.
    activity = F.least(week_avg, F.lit(1.0))
    weekdays = [
        F.when(F.weekday("day") == weekday, activity).otherwise(0.0)
        for weekday in range(7)
    ]
    features = F.array(
        last_level, week_avg, month_avg, F.coalesce("week_ago", week_avg), *weekdays
    )
    return examples.withColumn("features", array_to_vector(features))
