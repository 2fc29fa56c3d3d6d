"""Job that profiles every variable in the raw readings."""

import logging

from pyspark.sql import DataFrame

from panelspark.functions.calendar import day_name, day_of_week
from panelspark.operators.correlation import compute_variable_correlations
from panelspark.operators.distributions import (
    compute_box_plot_stats,
    compute_density_curves,
    compute_distribution_profile,
)
from panelspark.operators.profiling import build_dataset_overview
from panelspark.operators.rollups import daily_rollup
from panelspark.operators.selection import filter_by_variables
from panelspark.operators.variable_profiles import (
    format_variable_report,
    summarize_value_counts,
    compute_value_counts,
    build_variable_report,
)
from panelspark.plans.publishing import publish_report, publish_reports, report_path
from panelspark.session import run_concurrently
from panelspark.sources.csv_files import write_key_values
from panelspark.study import MOOD
from panelspark.workspace import materialize, materialize_and_measure

_log = logging.getLogger(__name__)

_MAX_NAMES_PER_WARNING = 20


def publish_overview(observations: DataFrame, folder: str) -> DataFrame:
    """Write the nine-line dataset overview to a single headerless file and return it."""
    overview = materialize(build_dataset_overview(observations))
    write_key_values(overview, report_path(folder, "overview"))
    return overview


def correlate_continuous(
    observations: DataFrame, summary: DataFrame, folder: str
) -> DataFrame:
    """Compute the correlation matrix of the continuous variables in ``summary``.

    ``summary`` is a variable summary, as returned by ``summarize_variables``. Ambiguous cells are
    written to the ``refused_cells`` report. Variables with no usable cells are written to
    ``variables_without_cells`` and logged as a warning.
    """
    correlations = compute_variable_correlations(
        observations, summary.filter("is_continuous")
    )
    unused_variables, metrics = materialize_and_measure(correlations.without_cells)
    publish_reports(
        observations.sparkSession,
        folder,
        refused_cells=lambda: correlations.refused,
        variables_without_cells=lambda: unused_variables,
    )
    if metrics.rows:
        names = [
            name
            for (name,) in unused_variables.orderBy("variable").take(
                _MAX_NAMES_PER_WARNING
            )
        ]
        _log.warning(
            "%d continuous variables without a usable cell: %s", metrics.rows, names
        )
    return correlations.matrix


def compute_weekday_box_plots(ratings: DataFrame) -> DataFrame:
    """Compute box plot statistics for each day of the week."""
    with_weekday = ratings.withColumn("day_of_week", day_of_week("time"))
    box_stats = compute_box_plot_stats(with_weekday, ["day_of_week"])
    day_col, *stat_cols = box_stats.columns
    return box_stats.select(day_col, day_name(day_col).alias("day_name"), *stat_cols)


def run_profile_report(observations: DataFrame, folder: str) -> DataFrame:
    """Profile the raw readings and write the results to ``<folder>/reports``.

    Returns the variable report. The readings are scanned four times: for the overview, the mood
    reports, the correlations, and the value counts from which all other reports are derived.
    """
    spark = observations.sparkSession

    def profile_variables() -> DataFrame:
        value_counts = compute_value_counts(observations)
        summary = materialize(summarize_value_counts(value_counts))

        def publish_variable_report() -> DataFrame:
            report = build_variable_report(value_counts, summary)
            publish_report(format_variable_report(report), folder, "variables")
            return report

        report, _ = run_concurrently(
            spark,
            publish_variable_report,
            lambda: publish_reports(
                spark,
                folder,
                distributions=lambda: compute_distribution_profile(
                    value_counts, summary, weight="n"
                ),
                density_curves=lambda: compute_density_curves(
                    value_counts, summary, weight="n"
                ),
                variable_correlations=lambda: correlate_continuous(
                    observations, summary, folder
                ),
            ),
        )
        return report

    def profile_mood() -> None:
        mood = materialize(
            filter_by_variables(observations, MOOD).select("variable", "time", "value")
        )
        publish_reports(
            spark,
            folder,
            daily_mood=lambda: daily_rollup(mood),
            mood_by_weekday=lambda: compute_weekday_box_plots(mood),
        )

    report, *_ = run_concurrently(
        spark,
        profile_variables,
        profile_mood,
        lambda: publish_overview(observations, folder),
    )
    return report
