"""Larger inputs produce more partitions rather than larger ones, without changing results."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from panelspark import settings
from panelspark.operators.neighbours import find_nearest_readings
from panelspark.operators.rolling_quartiles import with_rolling_quartiles
from panelspark.queries import exploration, features
from panelspark.sources.tables import read_observations
from tests.builders import make_daily_readings, readings, write_observations
from tests.comparison import assert_same_rows

TASK_ROWS = 100


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write 1,600 readings in short series, each with one missing value and one outlier."""
    rows = []
    for n in range(200):
        values = [n + 0.1, n + 0.3, None, n + 0.2, n + 0.4, 9000, n + 0.5, n]
        rows += make_daily_readings(values, f"p{n}", "screen", 10 * n)
    return write_observations(tmp_path_factory.mktemp("series"), rows)


@pytest.fixture
def in_small_tasks(spark):
    """Build a DataFrame with a small task size and check that it matches the default-size result."""

    def build_and_compare(build_df) -> DataFrame:
        expected = build_df().toArrow()
        spark.conf.set(settings.TASK_ROWS_KEY, TASK_ROWS)
        result_df = build_df()
        assert_same_rows(result_df, expected)
        return result_df

    yield build_and_compare
    spark.conf.unset(settings.TASK_ROWS_KEY)


def get_max_partition_rows(df: DataFrame) -> int:
    return max(
        row_count for _, row_count in df.groupBy(spark_partition_id()).count().collect()
    )


def assert_partition_sizes_bounded(df: DataFrame) -> None:
    assert get_max_partition_rows(df.localCheckpoint()) <= 3 * TASK_ROWS


def test_rolling_quartiles_split_long_series_across_partitions(
    spark, limits, in_small_tasks
):
    df = readings(spark, make_daily_readings([day * 37 % 101 for day in range(400)]))
    group_row_limits = iter([None, 100])

    def build_with_next_limit() -> DataFrame:
        limits(group_rows=next(group_row_limits))
        return with_rolling_quartiles(df)

    assert in_small_tasks(build_with_next_limit).rdd.getNumPartitions() >= 12


def test_five_day_stats_partition_sizes_are_bounded(spark, data_dir, in_small_tasks):
    assert_partition_sizes_bounded(
        in_small_tasks(lambda: features.rolling_five_day_stats(spark, data_dir))
    )


def test_wide_readings_partition_sizes_are_bounded(spark, data_dir, in_small_tasks):
    assert_partition_sizes_bounded(
        in_small_tasks(lambda: exploration.wide_readings(spark, data_dir))
    )


def test_neighbour_search_partition_sizes_are_bounded(spark, data_dir, in_small_tasks):
    def find_neighbours() -> DataFrame:
        neighbours_df = find_nearest_readings(
            read_observations(spark, data_dir), lit(True), 3
        )
        return neighbours_df.selectExpr("seq", "to_json(neighbours) AS neighbours")

    assert_partition_sizes_bounded(in_small_tasks(find_neighbours))
