"""Train and apply each model on an export, given a Spark session and the export directory.

Model artifacts are written to `folder`, which must not exist yet and defaults to a scratch path.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.functions.numbers import owner_band
from pagelake.ml import anomalies, bands, forecast, segments
from pagelake.operators.snapshots import get_latest_snapshots
from pagelake.session import materialize, new_scratch_path, materialize_to_folder
from pagelake.sources.export import read_export

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5


def owner_band_classifier(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Train and save a model excluding the holdout set, then predict every game's owner band."""
    games = materialize(
        get_latest_snapshots(read_export(spark, data_dir, "silver_games")).select(
            "appid",
            (F.col("appid") % HOLDOUT_MODULUS == 0).alias("held_out"),
            owner_band(F.col("owners")).alias("actual_band"),
            *bands.COUNT_COLUMNS,
        )
    )
    model = bands.train_band_model(games.where(~F.col("held_out")), "actual_band")
    if model is None:
        scored = games.withColumn("predicted_band", F.lit(None).cast("string"))
    else:
        folder = folder or new_scratch_path(spark, "band-model")
        model.save(folder)
        log.info("Saved the owner band model to %s", folder)
        scored = bands.predict_bands(PipelineModel.load(folder), games)
    return scored.drop(*bands.COUNT_COLUMNS)


def player_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest day's player counts from earlier days and log the forecast error."""
    backtest = forecast.backtest_latest_day(
        read_export(spark, data_dir, "silver_games")
    )
    errors = forecast.compute_forecast_errors(backtest)
    log.info("Forecast error: %s by the model, %s by the last value", *errors)
    return backtest


def game_segments(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Cluster games into eight segments and write a table of their centroids and sizes."""
    segmented = segments.segment_games(read_export(spark, data_dir, "silver_games"))
    folder = folder or new_scratch_path(spark, "segment-centres")
    segments.compute_segment_centroids(segmented).write.parquet(folder)
    log.info("Wrote the segments' centres and sizes to %s", folder)
    return segmented


def snapshot_anomaly_scores(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Fit and save daily baselines, then score every snapshot row against them."""
    deviations = materialize(
        anomalies.compute_deviations(read_export(spark, data_dir, "silver_games"))
    )
    folder = folder or new_scratch_path(spark, "daily-norms")
    baselines = materialize_to_folder(anomalies.fit_baselines(deviations), folder)
    log.info("Wrote the norms of a game's day to %s", folder)
    return anomalies.score_anomalies(deviations, baselines)
