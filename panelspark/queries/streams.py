"""Streaming jobs backfilled from the stored tables. Each returns its final output table."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.streaming.latest_features import keep_latest_mood_features
from panelspark.streaming.rollups import keep_daily_rollup
from panelspark.streaming.runner import replay_table
from panelspark.streaming.uploads import (
    keep_current_readings,
    keep_rating_pairs,
    keep_upload_profile,
)
from panelspark.workspace import new_scratch_path


def stream_upload_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the upload stream and return the latest version of each reading."""
    folder = output_dir or new_scratch_path(spark, "current-readings")
    stream_df = replay_table(spark, data_dir, "observation_uploads", folder)
    return keep_current_readings(stream_df, folder)


def stream_upload_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile upload volume, missing values, value range and delay by variable and receipt date."""
    folder = output_dir or new_scratch_path(spark, "upload-profile")
    stream_df = replay_table(spark, data_dir, "observation_uploads", folder)
    return keep_upload_profile(stream_df, folder)


def stream_arousal_valence_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join uploaded arousal and valence ratings, regardless of the delay between their arrivals."""
    folder = output_dir or new_scratch_path(spark, "rating-pairs")
    stream_df = replay_table(spark, data_dir, "observation_uploads", folder)
    return keep_rating_pairs(stream_df, folder)


def stream_daily_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the daily count, mean and total per participant and variable."""
    folder = output_dir or new_scratch_path(spark, "daily-rollup")
    stream_df = replay_table(spark, data_dir, "observations", folder)
    return keep_daily_rollup(stream_df, folder)


def stream_latest_mood_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the five-day features for each participant's latest mood rating."""
    folder = output_dir or new_scratch_path(spark, "latest-features")
    stream_df = replay_table(spark, data_dir, "observations", folder)
    return keep_latest_mood_features(stream_df, folder)
