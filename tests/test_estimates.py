"""Tests that estimates stay within error bounds and models beat baselines on held-out data."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagelake.analytics.queries import (
    approx_distinct_counts,
    approx_metric_quantiles,
    refresh_marts,
)
from pagelake.ml import anomalies, bands, forecast, segments
from pagelake.ml import queries as models
from pagelake.operators.snapshots import get_latest_snapshots
from pagelake.registry import get_named_queries
from pagelake.sources.export import read_export
from pagelake.sql_definitions import defined_in_sql, load_sql_definition
from tests.builders import games
from tests.support import assert_same_rows, to_multiset, run_sql


@pytest.fixture
def silver(spark, typical_export):
    return read_export(spark, typical_export, "silver_games")


def sql_rows(export: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(export, load_sql_definition(name)).to_pylist()
    ]


def assert_extends_sql_result(result, export: str, name: str) -> None:
    """Assert that the result matches the named SQL query, ignoring the final prediction column."""
    input_df = result.drop(result.columns[-1])
    assert_same_rows(input_df.toArrow(), run_sql(export, load_sql_definition(name)))


@pytest.mark.parametrize(
    "name", sorted(set(get_named_queries()) - set(defined_in_sql()))
)
def test_empty_input_returns_empty_result(spark, empty_export, name):
    assert get_named_queries()[name](spark, empty_export).collect() == []


def test_distinct_counts_are_within_five_percent(spark, export):
    exact_counts = {
        row[:3]: row[3] for row in sql_rows(export, "exact_distinct_counts")
    }
    estimates = {
        row[:3]: row[3] for row in approx_distinct_counts(spark, export).collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(spark, export):
    metric_rows = sql_rows(export, "known_metric_values")
    metric_values = {
        (day, metric): np.array(values) for day, metric, values in metric_rows
    }
    rows = approx_metric_quantiles(spark, export).collect()
    assert sorted(row[:3] for row in rows) == [
        (*k, p) for k in sorted(metric_values) for p in (50, 90, 99)
    ]
    for day, metric, percentile, count, estimate in rows:
        values = metric_values[day, metric]
        assert count == len(values)
        assert estimate in values
        assert (values < estimate).sum() <= (percentile + 0.5) / 100 * count + 1
        assert (values <= estimate).sum() >= (percentile - 0.5) / 100 * count - 1


def test_band_model_predicts_a_training_label_for_every_game(spark, export):
    predictions = models.owner_band_classifier(spark, export)
    assert_extends_sql_result(predictions, export, "games_to_classify")
    result = predictions.toPandas()
    assert set(result.predicted_band) <= set(
        result[~result.held_out].actual_band.dropna()
    )


def test_band_model_beats_majority_class_baseline_on_held_out_games(
    spark, typical_export
):
    labelled = models.owner_band_classifier(spark, typical_export).toPandas().dropna()
    majority_class = labelled[~labelled.held_out].actual_band.mode()[0]
    holdout = labelled[labelled.held_out]
    accuracy = (holdout.actual_band == holdout.predicted_band).mean()
    assert accuracy >= (holdout.actual_band == majority_class).mean() + 0.08


def test_band_model_is_independent_of_partitioning(silver):
    stages_a, stages_b = (
        bands.train_band_model(
            get_latest_snapshots(silver).repartition(num_partitions), "owners"
        ).stages
        for num_partitions in (1, 5)
    )
    assert stages_a[0].labelsArray == stages_b[0].labelsArray
    assert (stages_a[1].pi, stages_a[1].theta) == (stages_b[1].pi, stages_b[1].theta)


def test_forecast_covers_every_game_with_history(spark, export):
    result = models.player_forecast(spark, export)
    assert_extends_sql_result(result, export, "games_to_forecast")
    assert all(0 <= row.predicted_ccu < float("inf") for row in result.collect())


def test_forecast_beats_last_value_baseline_without_target_leakage(silver):
    backtest = forecast.backtest_latest_day(silver)
    errors = forecast.compute_forecast_errors(backtest)
    assert errors.model <= 0.95 * errors.last_value

    last_day = get_latest_snapshots(silver).agg(F.max("dt")).first()[0]
    masked_ccu = F.when((F.col("dt") == last_day) & (F.col("ccu") >= 0), 7).otherwise(
        F.col("ccu")
    )
    masked_predictions = forecast.backtest_latest_day(
        silver.withColumn("ccu", masked_ccu)
    )
    predictions, masked_predictions = (
        dict(df.select("appid", "predicted_ccu").collect())
        for df in (backtest, masked_predictions)
    )
    assert masked_predictions == pytest.approx(predictions, rel=1e-9, abs=1e-9)


def test_segmentation_covers_games_with_complete_features_and_writes_centroids(
    spark, export, tmp_path
):
    result = models.game_segments(spark, export, str(tmp_path / "centres"))
    assert_extends_sql_result(result, export, "games_to_segment")
    centroids = spark.read.parquet(str(tmp_path / "centres"))
    assert to_multiset(centroids, "segment", "games") == to_multiset(
        result.groupBy("segment").count()
    )


def test_segments_have_low_within_cluster_variance_and_are_deterministic(silver):
    result = segments.segment_games(silver).toPandas()
    features = np.log1p(result[list(segments.FEATURE_COLUMNS)].astype(float))
    residuals = features - features.groupby(result.segment).transform("mean")
    assert set(result.segment) == set(range(8))
    assert (residuals**2).sum().sum() <= 0.2 * (
        (features - features.mean()) ** 2
    ).sum().sum()

    rerun = segments.segment_games(silver.repartition(3)).select("appid", "segment")
    assert dict(rerun.collect()) == dict(zip(result.appid, result.segment, strict=True))


@pytest.mark.parametrize("counts", [[1], [1, 1, 1], [1, 50, 50], [0, 50, 9000]])
def test_each_distinct_point_gets_own_segment_when_fewer_points_than_segments(
    spark, counts
):
    rows = [
        dict.fromkeys(segments.FEATURE_COLUMNS, n) | {"appid": appid}
        for appid, n in enumerate(counts)
    ]
    result = segments.segment_games(games(spark, *rows))
    assert result.count() == len(counts)
    assert (
        len(to_multiset(result, "segment"))
        == len(to_multiset(result, "ccu", "segment"))
        == len(set(counts))
    )


def test_flags_injected_anomalies_but_not_normal_noise(spark):
    rng = random.Random(4)
    start_date = date(2026, 2, 2)
    # Deliberately corrupted values, keyed by (appid, day offset).
    injected_anomalies = {
        (3, 9): {"ccu": 90_000},
        (4, 13): {"positive": 2},
        (5, 0): {"negative": -1},
        (6, 5): {"average_forever": 2**31 - 1},
    }
    rows = [
        {
            "appid": appid,
            "dt": str(start_date + timedelta(day)),
            "ccu": int(600 * rng.lognormvariate(0, 0.1) * (2 if day % 7 >= 5 else 1)),
            "positive": 5000 + day,
            "negative": rng.choice([None, 100]),
            "average_forever": 300,
        }
        | injected_anomalies.get((appid, day), {})
        for appid in range(100)
        for day in range(14)
    ]
    deviations = anomalies.compute_deviations(games(spark, *rows))
    scores = anomalies.score_anomalies(
        deviations, anomalies.fit_baselines(deviations)
    ).collect()

    assert len(scores) == len(rows)
    assert {(row.appid, row.dt, row.metric) for row in scores if row.flagged} == {
        (appid, str(start_date + timedelta(day)), *overrides)
        for (appid, day), overrides in injected_anomalies.items()
    }


def test_anomaly_rate_is_low_on_typical_catalog(spark, typical_export):
    scores = models.snapshot_anomaly_scores(spark, typical_export).toPandas()
    assert len(scores) == run_sql(typical_export, "FROM silver_games").num_rows
    assert (scores.score >= 0).all()
    assert 0 < scores.impossible.mean() < scores.flagged.mean() < 0.05


def test_flags_decreases_and_missing_metrics_but_not_day_after_spike(spark):
    default_metrics = {"ccu": 100, "negative": 40, "average_forever": 300}
    injected_anomalies = {
        (1, 1): {"ccu": 90_000},
        (2, 6): {"positive": 5003},
        (3, 6): dict.fromkeys(anomalies.METRICS),
    }
    rows = [
        {
            "appid": appid,
            "dt": f"2026-03-1{day}",
            "positive": 5000 + day,
            **default_metrics,
        }
        | injected_anomalies.get((appid, day), {})
        for appid in range(30)
        for day in range(10)
    ]
    rows += [
        rows[0] | {"appid": None, "ccu": -1},
        rows[0] | {"dt": "soon"},
        rows[0] | {"dt": None},
    ]
    deviations = anomalies.compute_deviations(games(spark, *rows))
    scores = anomalies.score_anomalies(deviations, anomalies.fit_baselines(deviations))

    assert scores.where("flagged IS NOT NULL").count() == len(rows)
    assert set(to_multiset(scores.where("flagged"), "appid", "dt", "reason")) == {
        (1, "2026-03-11", "distance"),
        (2, "2026-03-16", "fall"),
        (3, "2026-03-16", "missing"),
        (None, "2026-03-10", "impossible"),
    }


def test_shrinkage_toward_metric_baseline_decreases_smoothly_with_sample_size(spark):
    # Initial CCU -> (game count, growth factor). The largest cohort stays flat; the rest double.
    cohorts = {
        100: (2000, 1),
        1000: (1, 2),
        10_000: (39, 2),
        100_000: (40, 2),
        1_000_000: (400, 2),
    }
    rows = [
        {"appid": ccu * 10**4 + n, "dt": day, "ccu": value}
        for ccu, (count, growth) in cohorts.items()
        for n in range(count)
        for day, value in (("2026-03-01", ccu), ("2026-03-02", ccu * growth))
    ]
    baselines = anomalies.fit_baselines(
        anomalies.compute_deviations(games(spark, *rows))
    )
    deviation_by_sample_size = dict(
        list(
            to_multiset(
                baselines.where("metric = 'ccu' AND context >= 0"),
                "examples",
                "usual_gap",
            )
        )
    )
    assert deviation_by_sample_size == pytest.approx(
        {2000: 0, 1: 0.03, 39: 0.456, 40: 0.46, 400: 0.657}, abs=0.005
    )


def test_incremental_mart_refresh_matches_full_rebuild(spark, export):
    actual = refresh_marts(spark, export).toArrow()
    expected = run_sql(export, load_sql_definition("rebuilt_marts"))
    assert_same_rows(actual.drop_columns("estimate"), expected.drop_columns("estimate"))
    sort_keys = [(name, "ascending") for name in ("grain", "period", "column_name")]
    estimates, exact_counts = (
        table.sort_by(sort_keys)["estimate"].drop_null() for table in (actual, expected)
    )
    assert estimates.to_pylist() == pytest.approx(exact_counts.to_pylist(), rel=0.05)
