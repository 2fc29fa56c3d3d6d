"""Scalability checks on physical plans: column pruning, filter pushdown, scans and shuffles."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from panelspark.operators.features import build_mood_features
from panelspark.operators.selection import filter_valid_readings
from panelspark.plans.cleaning import impute_and_repair, run_cleaning
from panelspark.plans.exploration_report import run_exploration_report
from panelspark.plans.profile_report import run_profile_report
from panelspark.queries import exploration, features, profiling
from panelspark.sources.tables import read_observations
from tests.builders import make_daily_readings, readings


def get_executed_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


@pytest.fixture
def plans_of(spark, awkward_dir, monkeypatch):
    """Yield a function that concatenates the plans of a query's checkpoints and its result."""
    original_checkpoint = DataFrame.checkpoint
    checkpoint_plans = []

    def record_plan_and_checkpoint(df: DataFrame) -> DataFrame:
        checkpoint_plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    def collect_plans(query) -> str:
        result_df = query(spark, awkward_dir)
        return "\n".join([*checkpoint_plans, get_executed_plan(result_df)])

    monkeypatch.setattr(DataFrame, "checkpoint", record_plan_and_checkpoint)
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    yield collect_plans
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def get_pushed_filters(plans: str) -> dict[str, str]:
    """Return the filters pushed down to each Parquet scan, keyed by the columns it reads."""
    scans = re.findall(
        r"Scan parquet.*PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", plans
    )
    filters_by_columns = {
        re.sub(r":\w+", "", columns): filters for filters, columns in scans
    }
    assert len(filters_by_columns) == len(scans), "the same columns are read twice"
    return filters_by_columns


@pytest.mark.parametrize(
    ("query", "columns", "pushed"),
    [
        (exploration.daily_variable_rollup, "time,variable,value", "IsNotNull(time)"),
        (exploration.daily_usage_matrix, "time,variable,value", "In(variable"),
        (exploration.participant_day_panel, "id,time,variable,value", "IsNotNull(id)"),
        (profiling.missing_by_participant, "id,value", "IsNotNull(id)"),
        (profiling.variable_moments, "variable,value", "IsNotNull(variable)"),
    ],
)
def test_rollups_use_one_pruned_scan_and_one_shuffle(plans_of, query, columns, pushed):
    plans = plans_of(query)
    assert list(get_pushed_filters(plans)) == [columns]
    assert pushed in get_pushed_filters(plans)[columns]
    assert plans.count("Exchange ") == 1


def test_feature_job_scans_only_for_mood_and_participant_codes(plans_of):
    pushed_filters = get_pushed_filters(plans_of(features.feature_table_job))
    assert pushed_filters.keys() == {"seq,id", "seq,id,time,variable,value"}
    assert "EqualTo(variable,mood)" in pushed_filters["seq,id,time,variable,value"]


@pytest.mark.parametrize(
    ("job", "most_passes"),
    [
        (run_exploration_report, 7),
        (run_cleaning, 5),
        (run_profile_report, 4),
        (
            lambda observations_df, _: impute_and_repair(
                filter_valid_readings(observations_df)
            ),
            3,
        ),
    ],
    ids=["exploration", "cleaning", "profile", "repair"],
)
def test_jobs_scan_input_a_bounded_number_of_times(
    spark, study_dir, tmp_path, job, most_passes
):
    observations_df = read_observations(spark, study_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    result_df = job(
        observations_df.mapInArrow(count_rows, observations_df.schema), str(tmp_path)
    )
    result_df.write.format("noop").save(mode="overwrite")
    assert 1 <= rows_read.value / observations_df.count() <= most_passes


def test_rolling_windows_and_lags_share_one_shuffle(spark):
    ratings_df = readings(spark, make_daily_readings(range(9))).withColumnRenamed(
        "time", "datetime"
    )
    assert get_executed_plan(build_mood_features(ratings_df)).count("Exchange ") == 1


@pytest.mark.parametrize("query", [profiling.variable_inventory])
def test_row_numbering_avoids_single_partition_shuffle(plans_of, query):
    assert "SinglePartition" not in plans_of(query)
