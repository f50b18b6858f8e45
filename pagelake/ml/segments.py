"""Cluster games by reviews, players and playtime."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.operators.snapshots import get_latest_snapshots
from pagelake.session import materialize

FEATURE_COLUMNS = ("positive", "negative", "ccu", "average_forever")

_MIN_TASKS = 8
_GAMES_PER_TASK = 250_000


def segment_games(silver: DataFrame, num_segments: int = 8, seed: int = 7) -> DataFrame:
    """Assign a `segment` by k-means on log features to games whose latest features are all valid."""
    games = materialize(
        get_latest_snapshots(silver)
        .select("appid", *FEATURE_COLUMNS)
        .dropna()
        .where(F.least(*FEATURE_COLUMNS) >= 0)
    )
    num_games = games.count()
    if num_games == 0:
        return games.withColumn("segment", F.lit(None).cast("int"))

    points = games.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, FEATURE_COLUMNS)))
    )
    # Initial centroids are sampled by position, so partitioning and order must be deterministic.
    num_partitions = max(_MIN_TASKS, num_games // _GAMES_PER_TASK)
    sorted_points = points.repartition(num_partitions, "appid").sortWithinPartitions(
        "appid"
    )
    # The default solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=num_segments, seed=seed, tol=0.01, solver="row", predictionCol="segment"
    )
    return k_means.fit(sorted_points).transform(points).drop("features")


def compute_segment_centroids(segmented: DataFrame) -> DataFrame:
    """Return each segment's game count and centroid (the mean `ln(1 + value)` of each feature)."""
    centroid = [F.avg(F.log1p(name)).alias(f"log_{name}") for name in FEATURE_COLUMNS]
    return segmented.groupBy("segment").agg(F.count("*").alias("games"), *centroid)
