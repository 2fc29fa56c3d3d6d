"""Aggregations for histograms, density curves and box plots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, sequence, when

from panelspark.functions.columns import to_aliased_columns
from panelspark.functions.values import TOLERANCE
from panelspark.operators.quartiles import QUARTILES, compute_group_quartiles
from panelspark.operators.selection import (
    filter_complete_rows,
    filter_observed_values,
    select_weighted_values,
)
from panelspark.operators.skew import LookupTable, join_lookup
from panelspark.operators.variable_profiles import variable_kind_label
from panelspark.study import MOOD
from panelspark.workspace import materialize_and_measure

CONTINUOUS_BINS = 20
MOOD_BINS = 10

# Binned KDE: values are replaced by the mean of their grid cell, and the kernel is truncated at a
# radius measured in bandwidths. The combined error is at most about 0.01% of the peak density.
_CELLS_PER_BANDWIDTH = 256
_KERNEL_RADIUS = 10


def _compute_bin_counts(
    observations: DataFrame, bin_spec: DataFrame, bins: int, weight: str | None = None
) -> DataFrame:
    """Count continuous variables in ``bins`` equal-width bins, and the others by distinct value.

    ``bin_spec`` has ``min_value``, ``max_value`` and ``is_continuous`` per variable; other columns
    are passed through. Bins are half-open, except that the last includes its upper edge. Empty bins
    are kept.
    """
    range_sql = "(max_value - min_value)"
    bin_index_sql = f"least(floor({bins} * (value - min_value) / {range_sql} + {TOLERANCE}), {bins - 1})"
    continuous_bins_sql = f"""transform(sequence(0, {bins - 1}), bin -> (
        min_value + bin * {range_sql} / {bins} AS lo,
        if(bin = {bins - 1}, max_value, min_value + (bin + 1) * {range_sql} / {bins}) AS hi,
        coalesce(counts[double(bin)], 0) AS n))"""
    discrete_bins_sql = """transform(sort_array(map_entries(counts)), entry -> (
        entry.key AS lo, entry.key AS hi, entry.value AS n))"""
    values_df = select_weighted_values(observations, ["variable"], weight)
    return (
        join_lookup(values_df, bin_spec, ["variable"], "inner")
        .groupBy(
            *bin_spec.columns,
            *to_aliased_columns(slot=f"if(is_continuous, {bin_index_sql}, value)"),
        )
        .agg(*to_aliased_columns(count="sum(_weight)"))
        .groupBy(bin_spec.columns)
        .agg(
            *to_aliased_columns(counts="map_from_entries(collect_list((slot, count)))")
        )
        .withColumn(
            "bars",
            expr(f"if(is_continuous, {continuous_bins_sql}, {discrete_bins_sql})"),
        )
        .selectExpr("*", "posexplode(bars) AS (bin, bar)")
        .select(*bin_spec.columns, "bin", "bar.*")
    )


def compute_histogram(observations: DataFrame, bins: int) -> DataFrame:
    """Compute an equal-width histogram per variable, padding a constant's range by 0.5 each side."""
    padding_sql = "if(min(value) = max(value), 0.5D, 0)"
    bin_spec = (
        filter_observed_values(observations)
        .groupBy("variable")
        .agg(
            *to_aliased_columns(
                min_value=f"min(value) - {padding_sql}",
                max_value=f"max(value) + {padding_sql}",
                is_continuous="true",
            )
        )
    )
    return _compute_bin_counts(observations, bin_spec, bins).select(
        "variable", "bin", "lo", "hi", "n"
    )


def compute_distribution_profile(
    observations: DataFrame, summary: DataFrame, weight: str | None = None
) -> DataFrame:
    """Compute a histogram and skewness per continuous variable, and value counts for the others.

    ``summary`` is the output of ``summarize_variables`` for the same readings. ``weight`` names the
    count column if the readings are pre-aggregated.
    """
    skewness = to_aliased_columns(skewness="if(is_continuous, skewness, NULL)")
    bin_spec = summary.select(
        "variable", "min_value", "max_value", "is_continuous", *skewness
    )
    return _compute_bin_counts(observations, bin_spec, CONTINUOUS_BINS, weight).select(
        "variable", "bin", variable_kind_label(), "lo", "hi", "n", "skewness"
    )


def compute_density_curves(
    observations: DataFrame,
    summary: DataFrame,
    weight: str | None = None,
    num_points: int = 200,
) -> DataFrame:
    """Compute a Gaussian KDE for mood and each continuous variable, using Scott's bandwidth.

    Takes the same inputs as :func:`compute_distribution_profile`. ``scaled`` is the density in the
    units of the variable's histogram. Values are pre-aggregated into fine cells before the shuffle,
    and each cell contributes only to nearby grid points, so the cost is one pass over the values.
    """
    bins = when(col("variable") == MOOD, MOOD_BINS).otherwise(CONTINUOUS_BINS)
    kde_params = LookupTable(
        summary.filter(col("is_continuous") | (col("variable") == MOOD))
        .filter("std_dev > 0")
        .select(
            "variable",
            "n",
            "min_value",
            "max_value",
            *to_aliased_columns(
                bandwidth="std_dev * pow(n, -0.2D)",
                step=f"(max_value - min_value) / {num_points - 1}",
            ),
        ),
        ["variable"],
    )
    values_df = select_weighted_values(observations, ["variable"], weight)
    cell_index = expr(
        f"floor((value - min_value) / bandwidth * {_CELLS_PER_BANDWIDTH})"
    )
    centre_sql = "sum(_weight * (value - min_value)) / sum(_weight)"
    radius_sql = f"{_KERNEL_RADIUS} * bandwidth"
    kernel_sql = "exp(-pow((grid_index * step - centre) / bandwidth, 2) / 2)"
    kernel_sums_df = (
        kde_params.join(values_df, "inner")
        .groupBy("variable", "bandwidth", "step", cell_index)
        .agg(*to_aliased_columns(weight="sum(_weight)", centre=centre_sql))
        .select(
            "*",
            *to_aliased_columns(
                first=f"int(greatest(0, ceil((centre - {radius_sql}) / step)))",
                last=f"int(least({num_points - 1}, floor((centre + {radius_sql}) / step)))",
            ),
        )
        .filter("first <= last")
        .withColumn("grid_index", explode(sequence("first", "last")))
        .groupBy("variable", "grid_index")
        .agg(*to_aliased_columns(mass=f"sum(weight * {kernel_sql})"))
    )
    density = expr("coalesce(mass, 0) / (n * bandwidth * sqrt(2 * pi()))")
    return (
        kde_params.table.withColumn(
            "grid_index", expr(f"explode(sequence(0, {num_points - 1}))")
        )
        .join(kernel_sums_df, ["variable", "grid_index"], "left")
        .select(
            "variable",
            "grid_index",
            *to_aliased_columns(
                x=f"if(grid_index = {num_points - 1}, max_value, min_value + grid_index * step)"
            ),
            "bandwidth",
            density.alias("density"),
            (density * expr("n * (max_value - min_value)") / bins).alias("scaled"),
        )
    )


def _count_values_with_outlier_flag(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's distinct values with ``count``, the group quartiles and ``is_outlier``."""
    counts_df = (
        filter_complete_rows(df, [*keys, "value"]).groupBy(*keys, "value").count()
    )
    materialized_df, metrics = materialize_and_measure(counts_df)
    quartiles_df = compute_group_quartiles(
        materialized_df, keys, weight="count", longest=metrics.rows
    )
    is_outlier_sql = "value < q1 - 1.5D * (q3 - q1) OR value > q3 + 1.5D * (q3 - q1)"
    return join_lookup(materialized_df, quartiles_df, keys, "inner").withColumn(
        "is_outlier", expr(is_outlier_sql)
    )


def compute_box_plot_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the quartiles, whiskers and distinct outlier values for each group.

    Whiskers extend to the furthest value within 1.5 IQR of the box, and never end inside it.
    ``outlier_values`` is intended for discrete ratings. For continuous values, drop that column so
    that it is not computed, and use :func:`find_outlier_values`.
    """
    inlier_filter = "FILTER (WHERE NOT is_outlier)"
    outlier_filter = "FILTER (WHERE is_outlier)"
    return (
        _count_values_with_outlier_flag(df, keys)
        .groupBy(*keys, "n", *QUARTILES)
        .agg(
            *to_aliased_columns(
                whisker_low=f"least(min(value) {inlier_filter}, q1)",
                whisker_high=f"greatest(max(value) {inlier_filter}, q3)",
                outlier_count=f"coalesce(sum(count) {outlier_filter}, 0)",
                outlier_values=f"sort_array(collect_list(value) {outlier_filter})",
            )
        )
    )


def find_outlier_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct ``value`` outside its group's whiskers, with its count ``n``."""
    outlier_columns = to_aliased_columns(
        side="if(value < q1, 'low', 'high')", n="count"
    )
    return (
        _count_values_with_outlier_flag(df, keys)
        .filter("is_outlier")
        .select(*keys, "value", *outlier_columns)
    )
