"""Exploration job: compute the data for the mood, activity and phone usage charts."""

from pyspark.sql import DataFrame

from panelspark.operators.correlation import compute_usage_correlations
from panelspark.operators.distributions import (
    MOOD_BINS,
    compute_box_plot_stats,
    compute_density_curves,
    compute_histogram,
)
from panelspark.operators.hexagons import compute_circumplex_hexbins
from panelspark.operators.profiling import (
    compute_column_completeness,
    describe_numeric,
    compute_coverage_stats,
)
from panelspark.operators.regression import (
    build_daily_points,
    bootstrap_pooled_mood_bands,
    fit_pooled_mood_regressions,
)
from panelspark.operators.rollups import (
    compute_daily_usage,
    compute_hourly_totals,
    roll_up_totals,
    build_summary_series,
    get_top_reporter_series,
)
from panelspark.operators.selection import filter_by_variables
from panelspark.operators.variable_profiles import (
    build_variable_inventory,
    summarize_variables,
)
from panelspark.plans.publishing import publish_reports
from panelspark.session import run_concurrently
from panelspark.study import MOOD, RATINGS
from panelspark.workspace import materialize


def run_exploration_report(observations: DataFrame, folder: str) -> DataFrame:
    """Write one table per chart of the raw readings to ``<folder>/reports``.

    Returns the summary series: mood by weekday, week, hour and date, daily activity and screen
    time, and total app usage.

    All charts are derived from two scans: one filters the ratings, and the other aggregates all
    readings by hour. Only the three full-table profiles scan the input again.
    """
    spark = observations.sparkSession
    ratings_df, hourly_totals_df = run_concurrently(
        spark,
        lambda: materialize(filter_by_variables(observations, *RATINGS)),
        lambda: materialize(compute_hourly_totals(observations)),
    )
    mood_df = filter_by_variables(ratings_df, MOOD)
    summary_series_df = build_summary_series(hourly_totals_df)
    daily_means_df = roll_up_totals(hourly_totals_df, ["variable", "obs_date"])
    daily_points_df = materialize(
        build_daily_points(
            daily_means_df.selectExpr("variable", "obs_date AS time", "mean AS value")
        )
    )
    publish_reports(
        spark,
        folder,
        column_completeness=lambda: compute_column_completeness(observations),
        numeric_summary=lambda: describe_numeric(observations),
        time_span=lambda: compute_coverage_stats(observations),
        variable_inventory=lambda: build_variable_inventory(
            roll_up_totals(hourly_totals_df, ["variable"])
        ),
        summary_series=lambda: summary_series_df,
        mood_histogram=lambda: compute_histogram(mood_df, MOOD_BINS),
        mood_density=lambda: compute_density_curves(
            mood_df, summarize_variables(mood_df)
        ),
        mood_by_participant=lambda: compute_box_plot_stats(mood_df, ["id"]),
        circumplex_hexagons=lambda: compute_circumplex_hexbins(ratings_df),
        top_reporter_series=lambda: get_top_reporter_series(mood_df),
        mood_regressions=lambda: fit_pooled_mood_regressions(daily_points_df),
        mood_regression_bands=lambda: bootstrap_pooled_mood_bands(daily_points_df),
        usage_correlations=lambda: compute_usage_correlations(
            compute_daily_usage(hourly_totals_df)
        ),
    )
    return summary_series_df
