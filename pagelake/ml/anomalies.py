"""Detect snapshot rows that are anomalous relative to their game's history.

The expected value is the median of the game's last three valid values, so a day can be scored as
soon as it is staged and a single outlier does not distort the next day. Baselines are fitted on
the whole catalogue per metric, weekday and game size bucket, because small games are far more
volatile than large ones and weekends are busier. The rates at which each metric drops or becomes
null are estimated too: player counts drop every other day, review totals almost never.
"""

from __future__ import annotations

import json
from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagelake.operators.snapshots import (
    get_valid_snapshots,
    game_window,
    has_valid_snapshot_key,
)

METRICS = ("ccu", "positive", "negative", "average_forever")
EVENT_TYPES = ("fall", "missing", "impossible")
ANOMALY_THRESHOLD = 6.0

_OVERFLOW_VALUE = 2**31 - 1
_NUM_SIZE_BUCKETS = 22
_NUM_CONTEXTS = 7 * _NUM_SIZE_BUCKETS
_GAP_BIN_WIDTH = 0.01
# From the 5th to the 95th percentile of a normal distribution, in standard deviations.
_CENTRAL_RANGE_STDDEVS = 3.29
_MIN_SPREAD = 0.05
# The prior baseline and its weight, expressed as a pseudo-count of observations.
_PRIOR = {"usual_gap": 0.0, "spread": 0.3}
_PRIOR_WEIGHT = 20


def compute_deviations(silver: DataFrame) -> DataFrame:
    """Return each row's `dt`, `appid` and, per metric, its deviation from the game's history.

    Each metric column is a struct of the `value`, the `expected` value, their log ratio (`gap`), a
    `context` id for the weekday and size bucket, and an `event` from `EVENT_TYPES`, if any. Rows
    without an id or a valid date have no history.
    """
    history_window = game_window().rowsBetween(Window.unboundedPreceding, -1)
    df = silver.select("dt", "appid", *METRICS)
    df = df.withColumns(
        {f"{metric}_0": _valid_count_or_null(F.col(metric)) for metric in METRICS}
    )
    series = get_valid_snapshots(df).withColumns(
        {
            f"{metric}_was_null": F.lag(F.isnull(metric)).over(game_window())
            for metric in METRICS
        }
    )
    for lag in range(3):
        valid = {m: F.when(F.isnotnull(f"{m}_0"), F.col(f"{m}_{lag}")) for m in METRICS}
        series = series.withColumns(
            {
                f"{m}_{lag + 1}": F.last(value, True).over(history_window)
                for m, value in valid.items()
            }
        )

    def build_deviation(metric: str) -> Column:
        value, a, b, c = (F.col(f"{metric}_{lag}") for lag in range(4))
        # With only two previous values, any value between them counts as expected.
        b, c = F.coalesce(b, a), F.coalesce(c, value)
        expected = F.when(
            a.isNotNull(), F.greatest(F.least(a, b), F.least(F.greatest(a, b), c))
        )
        event = (
            F.when(
                F.isnull(metric) & ~F.col(f"{metric}_was_null").eqNullSafe(True),
                "missing",
            )
            .when(F.isnotnull(metric) & value.isNull(), "impossible")
            .when(value < F.least(a, expected), "fall")
        )
        return F.struct(
            F.col(metric).alias("value"),
            expected.alias("expected"),
            F.log((value + 1.0) / (expected + 1.0)).alias("gap"),
            (
                F.weekday("day") * _NUM_SIZE_BUCKETS + F.log(expected + 1.0).cast("int")
            ).alias("context"),
            event.alias("event"),
        ).alias(metric)

    all_rows = series.unionByName(
        df.where(~has_valid_snapshot_key()), allowMissingColumns=True
    )
    return all_rows.select("dt", "appid", *map(build_deviation, METRICS))


def fit_baselines(deviations: DataFrame) -> DataFrame:
    """Estimate `usual_gap`, `spread` and event rates per `metric` and `context` from `deviations`.

    The row with a null context is the metric's global baseline. The others are shrunk towards it,
    more strongly for smaller samples. Gap and spread are based on percentiles, so they are robust
    to the outliers being detected. The percentiles are computed from a histogram of bounded size.
    """
    frequency = F.col("count")
    gap_bin = F.rint(F.col("gap") / _GAP_BIN_WIDTH).cast("int")
    p05, median, p95 = (F.col("steps")[index] * _GAP_BIN_WIDTH for index in range(3))
    baselines = (
        deviations.unpivot([], list(METRICS), "metric", "comparison")
        .select("metric", "comparison.*")
        .groupBy("metric", "context", "event", gap_bin.alias("step"))
        .count()
        .withColumn(
            "context", F.explode(F.array_distinct(F.array("context", F.lit(None))))
        )
        .groupBy("metric", "context")
        .agg(
            F.percentile("step", [0.05, 0.5, 0.95], frequency).alias("steps"),
            F.sum(F.when(F.isnotnull("step"), frequency).otherwise(0)).alias(
                "examples"
            ),
            *[
                (
                    F.sum(F.when(F.col("event") == e, frequency)) / F.sum(frequency)
                ).alias(e)
                for e in EVENT_TYPES
            ],
        )
        .withColumns(
            {"usual_gap": median, "spread": (p95 - p05) / _CENTRAL_RANGE_STDDEVS}
        )
        .drop("steps")
    )

    def shrink_towards(name: str, target: Column) -> Column:
        weight = F.col("examples") / (F.col("examples") + _PRIOR_WEIGHT)
        return F.coalesce(target + weight * (F.col(name) - target), target)

    for name, prior in _PRIOR.items():
        overall = F.when(F.isnull("context"), shrink_towards(name, F.lit(prior)))
        metric_prior = F.max(overall).over(Window.partitionBy("metric"))
        baselines = baselines.withColumn(
            name, F.coalesce(overall, shrink_towards(name, metric_prior))
        )
    return baselines


def score_anomalies(
    deviations: DataFrame, baselines: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each row's most anomalous `metric`, its `score` in standard deviations and a `reason`.

    The reason is `distance` from the expected value, or one of `EVENT_TYPES`. A row is `impossible`
    if a count is negative or has overflowed, and is then `flagged` regardless of its score. The
    baselines (at most 155 rows per metric) are collected and inlined in the query plan.
    """
    lookup = {(row.metric, row.context): row.asDict() for row in baselines.collect()}

    def score_metric(metric: str) -> list[Column]:
        overall = lookup.get((metric, None), _PRIOR)
        deviation = F.col(metric)
        by_context = [
            lookup.get((metric, context), overall) for context in range(_NUM_CONTEXTS)
        ]
        baselines_json = json.dumps(
            [[entry["usual_gap"], entry["spread"]] for entry in by_context]
        )
        baseline = F.from_json(F.lit(baselines_json), "ARRAY<ARRAY<DOUBLE>>")[
            deviation["context"]
        ]
        # Floor the spread at a change of one, which is a large relative change for a small count.
        spread = F.greatest(
            baseline[1],
            F.log(1 + 1 / (deviation["expected"] + 1.0)),
            F.lit(_MIN_SPREAD),
        )
        z_score = F.coalesce(F.abs(deviation["gap"] - baseline[0]) / spread, F.lit(0.0))
        # A Bernoulli event with rate p has a z-score of sqrt(1 / p - 1) when it occurs.
        event_scores = {
            event: sqrt(1 / overall[event] - 1)
            for event in EVENT_TYPES
            if overall.get(event)
        }
        event_score = F.from_json(
            F.lit(json.dumps(event_scores)), "MAP<STRING, DOUBLE>"
        )[deviation["event"]]
        return [
            F.struct(
                score.alias("score"),
                F.lit(metric).alias("metric"),
                reason.alias("reason"),
                *[deviation[name].alias(name) for name in ("value", "expected")],
            )
            for score, reason in (
                (z_score, F.lit("distance")),
                (event_score, deviation["event"]),
            )
        ]

    top_anomaly = F.greatest(
        *[candidate for metric in METRICS for candidate in score_metric(metric)]
    )
    is_impossible = F.greatest(
        *[F.col(m)["event"].eqNullSafe("impossible") for m in METRICS]
    )
    return (
        deviations.select(
            "dt", "appid", top_anomaly.alias("worst"), is_impossible.alias("impossible")
        )
        .select("dt", "appid", "worst.*", "impossible")
        .withColumn("flagged", F.col("impossible") | (F.col("score") >= threshold))
    )


def _valid_count_or_null(count: Column) -> Column:
    return F.when((count >= 0) & (count < _OVERFLOW_VALUE), count)
