"""Queries that profile the raw readings: counts, missing values, ranges and distributions."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.operators import audits, distributions, profiling, variable_profiles
from panelspark.operators.ordering import take_top_n
from panelspark.operators.quartiles import approximate_quartiles
from panelspark.operators.selection import filter_observed_values, filter_by_variables
from panelspark.operators.variable_profiles import (
    variable_kind_label,
    summarize_variables,
)
from panelspark.plans.profile_report import (
    correlate_continuous,
    publish_overview,
    run_profile_report,
    compute_weekday_box_plots,
)
from panelspark.sources.tables import read_observations, read_table
from panelspark.study import MOOD
from panelspark.workspace import new_scratch_path


def profile_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the full profile of the raw readings and return the per-variable report."""
    observations = read_observations(spark, data_dir)
    return run_profile_report(
        observations, output_dir or new_scratch_path(spark, "profile")
    )


def dataset_overview_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the nine summary metrics for the raw readings."""
    observations = read_observations(spark, data_dir)
    return publish_overview(
        observations, output_dir or new_scratch_path(spark, "overview")
    )


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five readings in file order."""
    return take_top_n(read_observations(spark, data_dir), ["seq"])


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type and its non-null and null counts."""
    return profiling.compute_column_completeness(read_observations(spark, data_dir))


def missing_by_participant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values for each participant that has any."""
    return profiling.missing_by_participant(read_observations(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    return profiling.describe_numeric(read_observations(spark, data_dir))


def recording_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time range and distinct counts for the study and for each participant."""
    return profiling.compute_recording_coverage(read_observations(spark, data_dir))


def variable_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recorded variables with the catalog, flagging absent and unlisted ones."""
    catalog = read_table(spark, data_dir, "variable_catalog")
    return audits.compute_variable_coverage(read_observations(spark, data_dir), catalog)


def value_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values outside the instrument's valid range for each catalog variable."""
    catalog = read_table(spark, data_dir, "variable_catalog")
    return audits.find_range_violations(read_observations(spark, data_dir), catalog)


def duplicate_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate (participant, time, variable) keys and whether their values conflict."""
    return audits.find_duplicate_keys(read_observations(spark, data_dir))


def variable_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the variables in order of first appearance, with row counts and value ranges."""
    summary = summarize_variables(read_observations(spark, data_dir))
    return variable_profiles.build_variable_inventory(summary)


def variable_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variable's kind, mean, standard deviation and skewness in a single pass."""
    summary = summarize_variables(read_observations(spark, data_dir))
    return summary.select(
        "variable", variable_kind_label(), "n", "mean", "std_dev", "skewness"
    )


def variable_outlying_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outliers beyond the whiskers of each variable's box plot."""
    return distributions.find_outlier_values(
        read_observations(spark, data_dir), ["variable"]
    )


def variable_robust_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variable's exact median and interquartile range, and flag discrete variables."""
    return variable_profiles.compute_robust_statistics(
        read_observations(spark, data_dir)
    )


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each value per variable and flag the mode."""
    return variable_profiles.compute_value_frequencies(
        read_observations(spark, data_dir)
    )


def approx_variable_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each variable's quartiles in a single low-cost pass."""
    return approximate_quartiles(
        filter_observed_values(read_observations(spark, data_dir)), ["variable"]
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct participants, dates and values per variable in a single low-cost pass."""
    return variable_profiles.estimate_distinct_counts(
        read_observations(spark, data_dir)
    )


def distribution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms and skewness for continuous variables, and value counts for the rest."""
    observations = read_observations(spark, data_dir)
    return distributions.compute_distribution_profile(
        observations, summarize_variables(observations)
    )


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the density curves that overlay the mood and continuous-variable histograms."""
    observations = read_observations(spark, data_dir)
    return distributions.compute_density_curves(
        observations, summarize_variables(observations)
    )


def mood_box_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mood box plot statistics for each day of the week."""
    return compute_weekday_box_plots(
        filter_by_variables(read_observations(spark, data_dir), MOOD)
    )


def variable_correlations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correlate continuous variables by participant and timestamp, and report duplicate keys."""
    observations = read_observations(spark, data_dir)
    folder = output_dir or new_scratch_path(spark, "correlations")
    return correlate_continuous(observations, summarize_variables(observations), folder)
