"""Reading statistics are exact, and the values per task stay bounded as the table grows."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from panelspark import settings
from panelspark.functions.columns import to_aliased_columns
from panelspark.operators.census import collect_reading_stats
from tests.builders import make_daily_readings, readings
from tests.comparison import assert_same_rows

TASK_ROWS = 50
ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def small_tasks(spark):
    spark.conf.set(settings.TASK_ROWS_KEY, TASK_ROWS)
    spark.conf.set(ARROW_BATCH_SIZE_KEY, TASK_ROWS // 2)
    yield
    spark.conf.unset(settings.TASK_ROWS_KEY)
    spark.conf.unset(ARROW_BATCH_SIZE_KEY)


def test_counts_are_exact_across_batches(spark, small_tasks):
    rows = make_daily_readings([day % 170 / 7 for day in range(400)], "p", "screen")
    rows += make_daily_readings([0.0, -0.0, None, 3] * 30, "q", "mood", 1000) * 2
    rows += make_daily_readings(
        [None] * 70, "q", "battery", 2000
    ) + make_daily_readings([3, 4], "p", "mood", 3000)
    df = readings(spark, rows).coalesce(2)
    stats = collect_reading_stats(df)
    series_aggs = to_aliased_columns(
        row_count="count(*)", n="count(value)", first_seq="min(seq)"
    )
    variable_aggs = to_aliased_columns(
        row_count="count(*)", distinct_values="count(DISTINCT value)"
    )
    assert_same_rows(stats.series, df.groupBy("id", "variable").agg(*series_aggs))
    assert_same_rows(stats.variables, df.groupBy("variable").agg(*variable_aggs))
    assert (stats.longest, stats.rows) == (400, len(rows))


def test_empty_table_has_empty_stats(spark):
    stats = collect_reading_stats(readings(spark, []))
    assert (stats.longest, stats.rows, stats.variables.count()) == (0, 0, 0)


def test_partition_count_scales_with_distinct_values(spark, small_tasks, monkeypatch):
    original_checkpoint = DataFrame.checkpoint
    plans = []

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_spy)
    for size in (1000, 2000):
        plans.clear()
        columns = to_aliased_columns(
            id="'p'", variable="if(seq % 2 = 0, 'screen', 'call')", value="seq / 3D"
        )
        stats = collect_reading_stats(
            spark.range(size).toDF("seq").select("seq", *columns)
        )
        assert stats.variables.agg(F.sum("distinct_values")).first()[0] == size
        partition_counts = re.findall(
            r"hashpartitioning\([^)]*value#[^)]*, (\d+)\)", "\n".join(plans)
        )
        assert partition_counts and min(map(int, partition_counts)) >= size / TASK_ROWS
