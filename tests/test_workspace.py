"""Tests for checkpointing, metrics collection, scratch paths and concurrent execution."""

from types import SimpleNamespace

import pytest

from panelspark.session import run_concurrently
from panelspark.workspace import (
    materialize_and_measure,
    new_scratch_path,
    get_shared_folder,
)


def test_metrics_are_collected_once_during_materialization(spark):
    df = spark.range(100, numPartitions=7)
    materialized_df, metrics = materialize_and_measure(df, total="sum(id)")
    assert (materialized_df.count(), metrics.rows, metrics.total) == (100, 100, 4950)

    _, metrics = materialize_and_measure(
        df.filter("id < 0").distinct(), total="sum(id)"
    )
    assert (metrics.rows, metrics.total) == (0, None)


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    assert new_scratch_path(spark, "job").startswith(get_shared_folder(spark))
    assert new_scratch_path(spark, "job") != new_scratch_path(spark, "job")


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
