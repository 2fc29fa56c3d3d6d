"""Exploratory queries on trends and correlations in mood, activity, screen time and app usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelspark.functions.columns import sanitize_column_names
from panelspark.functions.text import strip_app_category_prefix
from panelspark.operators import compliance, regression, reshape, rollups
from panelspark.operators.correlation import compute_usage_correlations
from panelspark.operators.distributions import (
    MOOD_BINS,
    compute_box_plot_stats,
    compute_histogram,
)
from panelspark.operators.hexagons import compute_circumplex_hexbins
from panelspark.operators.pairs import pair_readings
from panelspark.operators.selection import (
    filter_by_family,
    filter_by_variables,
    filter_valid_readings,
)
from panelspark.plans.exploration_report import run_exploration_report
from panelspark.plans.wide_table import run_wide_table
from panelspark.sources.tables import read_observations
from panelspark.study import MOOD
from panelspark.workspace import materialize, new_scratch_path


def exploration_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the data for every exploration chart and return the summary series."""
    observations = read_observations(spark, data_dir)
    return run_exploration_report(
        observations, output_dir or new_scratch_path(spark, "exploration")
    )


def daily_variable_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variable's daily mean and total across all participants."""
    return rollups.daily_rollup(read_observations(spark, data_dir))


def weekday_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variable's mean for each of the seven days of the week."""
    return rollups.compute_weekday_means(read_observations(spark, data_dir))


def iso_week_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variable's mean by ISO week, both per ISO year and pooled across years."""
    return rollups.compute_iso_week_means(read_observations(spark, data_dir))


def hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variable's mean by hour of day."""
    return rollups.compute_hourly_means(read_observations(spark, data_dir))


def app_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank app categories by total usage time."""
    return rollups.compute_category_totals(read_observations(spark, data_dir))


def top_reporter_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mood time series of the five participants with the most reports."""
    return rollups.get_top_reporter_series(read_observations(spark, data_dir))


def participant_day_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one wide row per participant and day, to compare participants without pooling."""
    return rollups.build_participant_day_panel(read_observations(spark, data_dir))


def mood_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of all mood ratings with ten equal-width bins."""
    mood = filter_by_variables(read_observations(spark, data_dir), MOOD)
    return compute_histogram(mood, MOOD_BINS).drop("variable")


def mood_box_by_participant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each participant's mood ratings."""
    return compute_box_plot_stats(
        filter_by_variables(read_observations(spark, data_dir), MOOD), ["id"]
    )


def mood_rating_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each participant's answered mood prompts, days with a response, and longest gap."""
    mood = filter_by_variables(
        filter_valid_readings(read_observations(spark, data_dir)), MOOD
    )
    return compliance.compute_rating_compliance(mood)


def mood_change_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the change between consecutive mood ratings by the time gap between them."""
    mood = filter_by_variables(
        filter_valid_readings(read_observations(spark, data_dir)), MOOD
    )
    return compliance.compute_change_by_horizon(mood)


def daily_usage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily usage time per app category with the daily mean mood, in wide format."""
    return reshape.build_daily_usage_matrix(read_observations(spark, data_dir))


def _load_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.compute_daily_usage(
        rollups.compute_hourly_totals(read_observations(spark, data_dir))
    )


def daily_usage_all_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily usage time for every recorded app category with mean mood, in long format."""
    return filter_by_family(
        reshape.align_to_target_dates(_load_daily_usage(spark, data_dir))
    ).select(
        "obs_date",
        "variable",
        strip_app_category_prefix("variable").alias("category"),
        "total",
        col("target_mean").alias("mood_avg"),
    )


def wide_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot sensor readings to one column per variable and quarantine ambiguous cells."""
    observations = read_observations(spark, data_dir)
    return sanitize_column_names(
        run_wide_table(observations, output_dir or new_scratch_path(spark, "wide"))
    )


def arousal_valence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each arousal rating with the valence rating given at the same timestamp."""
    return pair_readings(read_observations(spark, data_dir))


def circumplex_hexbin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valence and arousal pairs in hexagonal bins."""
    return compute_circumplex_hexbins(read_observations(spark, data_dir))


def daily_mood_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit separate linear regressions of daily mean mood on daily activity and screen time."""
    daily_points = materialize(
        regression.build_daily_points(read_observations(spark, data_dir))
    )
    return regression.fit_pooled_mood_regressions(daily_points)


def daily_mood_regression_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence band for each fit in :func:`daily_mood_regression`."""
    daily_points = materialize(
        regression.build_daily_points(read_observations(spark, data_dir))
    )
    return regression.bootstrap_pooled_mood_bands(daily_points)


def participant_mood_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-participant linear regressions of daily mood on activity and on screen time."""
    return regression.fit_participant_mood_regressions(
        read_observations(spark, data_dir)
    )


def usage_mood_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each app category's daily usage with the other categories and with mood."""
    return compute_usage_correlations(_load_daily_usage(spark, data_dir))
