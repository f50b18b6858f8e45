"""Tests for scratch directories and Spark config overrides."""

from types import SimpleNamespace

import pytest

from pagelake.session import materialize, overridden, new_scratch_path


def make_fake_cluster_session(**settings):
    """Return a minimal cluster session stub for resolving scratch paths."""
    conf = {"spark.master": "yarn"} | settings
    return SimpleNamespace(
        conf=conf, sparkContext=SimpleNamespace(getCheckpointDir=lambda: None)
    )


def test_scratch_paths_are_unique_and_under_shared_checkpoint_dir():
    session = make_fake_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path = new_scratch_path(session, "job")
    second_path = new_scratch_path(session, "job")
    assert first_path != second_path
    assert first_path.startswith("hdfs:///shared/job-")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        new_scratch_path(make_fake_cluster_session(), "job")


def test_materialized_dataframe_is_read_from_files(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.inputFiles()
    assert sorted(materialized_df.collect()) == [(0,), (1,), (2,)]


def test_config_is_restored_after_exception(spark):
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    with pytest.raises(KeyError), overridden(spark, {key: 3, "made.up.setting": "on"}):
        raise KeyError
    assert (spark.conf.get(key), spark.conf.get("made.up.setting", None)) == (
        original_value,
        None,
    )
