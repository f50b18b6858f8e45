"""Predict a game's owner band from its reviews, playtime and player count.

The model is naive Bayes on each count's order of magnitude. Training is a single integer
aggregation, so it needs no iterations and is deterministic regardless of partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake.functions.numbers import valid_count

COUNT_COLUMNS = (
    "positive",
    "negative",
    "userscore",
    "average_forever",
    "average_2weeks",
    "median_forever",
    "median_2weeks",
    "ccu",
)

# The magnitude is the bit length of count + 1, or 0 if the count is unknown.
_MAGNITUDE_BUCKETS = range(33)


def train_band_model(games: DataFrame, label_column: str) -> PipelineModel | None:
    """Fit the model on games with a non-null `label_column`, or return None if there are none."""
    labelled = games.where(F.col(label_column).isNotNull())
    if labelled.isEmpty():
        return None
    stages = [
        StringIndexer(inputCol=label_column, outputCol="label"),
        NaiveBayes(smoothing=0.5),
    ]
    return Pipeline(stages=stages).fit(_with_features(labelled))


def predict_bands(model: PipelineModel, games: DataFrame) -> DataFrame:
    """Add a `predicted_band` to every game, including those with missing counts."""
    indexer, classifier = model.stages
    band = F.lit(list(indexer.labelsArray[0]))[F.col("prediction").cast("int")]
    scored = classifier.transform(_with_features(games))
    return scored.select(*games.columns, band.alias("predicted_band"))


def _with_features(games: DataFrame) -> DataFrame:
    """Bucket each count into a token such as `ccu:7` and encode the tokens as a feature vector."""

    def build_token(name: str) -> Column:
        magnitude = F.length(F.bin(valid_count(F.col(name)).cast("long") + 1))
        return F.concat_ws(":", F.lit(name), F.coalesce(magnitude, F.lit(0)))

    vocab = [
        f"{name}:{magnitude}"
        for name in COUNT_COLUMNS
        for magnitude in _MAGNITUDE_BUCKETS
    ]
    encoder = CountVectorizerModel.from_vocabulary(
        vocab, inputCol="traits", outputCol="features"
    )
    return encoder.transform(
        games.withColumn("traits", F.array(*map(build_token, COUNT_COLUMNS)))
    )
