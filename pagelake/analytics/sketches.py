"""Approximate statistics from sketches whose size is bounded regardless of catalogue size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake.functions.numbers import valid_count
from pagelake.operators.snapshots import get_valid_snapshots

DISTINCT_COLUMNS = ("appid", "game_title", "developer", "publisher")
METRICS = ("ccu", "positive", "negative", "average_forever")

# 2 ** 16 HyperLogLog buckets: at most 64 KB per sketch, for a standard error of 0.4 percent.
_HLL_PRECISION = 16
# Limits the relative rank error of each quantile to 0.1 percent.
_QUANTILE_ACCURACY = 1000


def build_daily_sketches(
    silver: DataFrame, columns: Sequence[str] = DISTINCT_COLUMNS
) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of distinct values for each column and day."""
    # Values are hashed first because the sketch would ignore empty strings.
    hashes = {name: F.when(F.isnotnull(name), F.xxhash64(name)) for name in columns}
    return (
        get_valid_snapshots(silver)
        .groupBy("dt")
        .agg(
            *[
                F.hll_sketch_agg(value, _HLL_PRECISION).alias(name)
                for name, value in hashes.items()
            ]
        )
        .unpivot("dt", list(columns), "column_name", "sketch")
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and overall distinct counts from `build_daily_sketches` output."""
    periods = F.create_map(
        *(F.lit("day"), F.col("dt")),
        *(F.lit("week"), F.trunc(F.col("dt").cast("date"), "week").cast("string")),
        *(F.lit("all"), F.lit("all")),
    )
    return (
        sketches.select(
            F.explode(periods).alias("grain", "period"), "column_name", "sketch"
        )
        .groupBy("grain", "period", "column_name")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"))
    )


def estimate_metric_quantiles(
    silver: DataFrame,
    metrics: Sequence[str] = METRICS,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate daily quantiles for each metric, ignoring null and negative values."""
    probabilities = [percentile / 100 for percentile in percentiles]

    def summarize_metric(metric: str) -> Column:
        value = valid_count(F.col(metric))
        quantiles = F.percentile_approx(value, probabilities, _QUANTILE_ACCURACY)
        return F.struct(
            F.count(value).alias("value_count"), quantiles.alias("quantiles")
        )

    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "summary.quantiles")
    return (
        silver.where(F.col("dt").isNotNull())
        .groupBy("dt")
        .agg(*[summarize_metric(metric).alias(metric) for metric in metrics])
        .unpivot("dt", list(metrics), "metric", "summary")
        .select("*", F.explode(percentile_map).alias("percent", "estimate"))
        .select("dt", "metric", "percent", "summary.value_count", "estimate")
    )
