"""Queries for rolling and lag features, the labelled table, and train/test splits."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.operators.features import NETWORK_FEATURES, with_network_inputs
from panelspark.operators.ordering import take_top_n
from panelspark.operators.selection import filter_valid_readings
from panelspark.operators.series_windows import with_shifted_values, with_trailing_stats
from panelspark.operators.splits import (
    BY_PARTICIPANT,
    BY_TIME,
    with_ordered_split,
    with_random_split,
)
from panelspark.plans.features import labelled_features, run_features, write_mood_stage
from panelspark.plans.next_day import run_next_day_features
from panelspark.sources.csv_files import read_csv_inferred
from panelspark.sources.stages import LABELLED_STAGE, MOOD_STAGE
from panelspark.sources.tables import (
    conform_to_schema,
    read_observations,
    table_path,
    write_parquet,
)
from panelspark.workspace import new_scratch_path


def feature_table_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build five-day mood features from raw readings, labelled with the next rating's class.

    The cleaned mood stage, the feature table and the labelled table are written as CSV.
    """
    folder = output_dir or new_scratch_path(spark, "features")
    write_mood_stage(read_observations(spark, data_dir), folder)
    return run_features(spark, folder, MOOD_STAGE)


def next_day_feature_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build five-day rating and phone usage features, with next-day mean mood as the target."""
    observations = read_observations(spark, data_dir)
    return run_next_day_features(
        observations, output_dir or new_scratch_path(spark, "next-day")
    )


def labelled_table_preview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the labelled table, reload it with schema inference, and return the first five rows."""
    folder = output_dir or new_scratch_path(spark, "preview")
    LABELLED_STAGE.write(labelled_features(read_observations(spark, data_dir)), folder)
    reloaded_df = read_csv_inferred(spark, LABELLED_STAGE.path(folder))
    return take_top_n(
        conform_to_schema(reloaded_df, LABELLED_STAGE.types), BY_PARTICIPANT
    )


def rolling_five_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing five-day mean and standard deviation of each raw reading's series."""
    stats_df = with_trailing_stats(
        filter_valid_readings(read_observations(spark, data_dir))
    )
    return stats_df.selectExpr("seq", "n", "mean AS mean_5day", "std AS std_5day")


def lag_lead_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three lag values and one lead value for each raw reading within its series."""
    offsets = {"lag_1": 1, "lag_2": 2, "lag_3": 3, "next_value": -1}
    readings = filter_valid_readings(read_observations(spark, data_dir))
    return with_shifted_values(readings, offsets).select("seq", "value", *offsets)


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled rows to two 80/20 train/test splits, in participant and in time order."""
    keys_df = labelled_features(read_observations(spark, data_dir)).select(
        "seq", "id", "datetime"
    )
    time_split_df = with_ordered_split(keys_df, BY_TIME).selectExpr(
        *keys_df.columns, "place AS time_place", "is_test AS is_test_by_time"
    )
    return with_ordered_split(time_split_df).select(
        *keys_df.columns, "place", "is_test", "time_place", "is_test_by_time"
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled rows to an exact, reproducible 80/20 random train/test split."""
    labelled_df = labelled_features(read_observations(spark, data_dir))
    return with_random_split(labelled_df.select("seq", "mood_class"))


def network_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The standardised features and one-hot labels; ``sequences.parquet`` gets them as tensors."""
    folder = output_dir or new_scratch_path(spark, "network-inputs")
    inputs = with_network_inputs(labelled_features(read_observations(spark, data_dir)))
    write_parquet(
        inputs.select("seq", "sequence", "label"), table_path(folder, "sequences")
    )
    return inputs.select("seq", *(f"z_{name}" for name in NETWORK_FEATURES), "label")
