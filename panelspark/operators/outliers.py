"""Replace outliers with medians. No rows are dropped, and IQR fences use the original values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, when, zeroifnull

from panelspark.functions.columns import (
    ColumnOrName,
    as_column,
    to_aliased_columns,
    quoted,
)
from panelspark.functions.values import TOLERANCE, is_outside_bounds
from panelspark.operators.census import ReadingStats, collect_reading_stats
from panelspark.operators.quartiles import with_group_quartiles
from panelspark.operators.rolling_quartiles import (
    with_short_series_quartiles,
    with_rolling_quartiles,
)
from panelspark.operators.skew import LookupTable, join_lookup, split_by_group_size
from panelspark.session import run_concurrently
from panelspark.study import SERIES_KEYS
from panelspark.workspace import materialize

# Fence distance for each rule, in interquartile ranges (IQRs).
SERIES_IQR_MULTIPLIER = 2.5
RECENT_IQR_MULTIPLIER = 1.5


def is_discrete(
    distinct_count: ColumnOrName,
    row_count: ColumnOrName,
    count_threshold: int = 10,
    ratio_threshold: float = 0.05,
) -> Column:
    """Return whether a variable's distinct count or distinct-to-row ratio is below its threshold."""
    distinct_count = as_column(distinct_count)
    return (distinct_count < count_threshold) | (
        distinct_count / as_column(row_count) < ratio_threshold
    )


def flag_discrete_variables(readings: DataFrame) -> DataFrame:
    """Compute ``row_count`` and ``is_discrete`` for each variable, across all participants."""
    discrete_flag = is_discrete(count_distinct("value"), count("*")).alias(
        "is_discrete"
    )
    return readings.groupBy("variable").agg(
        count("*").alias("row_count"), discrete_flag
    )


def replace_outliers_with_median(df: DataFrame) -> DataFrame:
    """Replace each value below ``fence_low`` or above ``fence_high`` with ``median``.

    Adds ``original`` and ``repaired``.
    """
    flagged = df.withColumns(
        {
            "original": col("value"),
            "repaired": is_outside_bounds("value", "fence_low", "fence_high"),
        }
    )
    return flagged.withColumn("value", expr("if(repaired, median, original)"))


def _series_fence_exprs(iqr_multiplier: float) -> dict[str, str]:
    margin = f"if(q3 - q1 < {TOLERANCE}, 1D, {iqr_multiplier}D * (q3 - q1))"
    return {"fence_low": f"q1 - {margin}", "fence_high": f"q3 + {margin}"}


def _recent_fence_exprs(iqr_multiplier: float) -> dict[str, str]:
    margin = f"{iqr_multiplier}D * (q3 - q1)"
    return {"fence_low": f"median - {margin}", "fence_high": f"median + {margin}"}


def repair_against_series(
    readings: DataFrame,
    iqr_multiplier: float = SERIES_IQR_MULTIPLIER,
    longest: int | None = None,
    expected: int = 0,
) -> DataFrame:
    """Replace outliers in discrete values, such as ratings, using whole-series quartiles.

    The fences are ``iqr_multiplier`` IQRs outside the quartiles, or 1 outside if the IQR is 0.
    """
    quartiles_df = with_group_quartiles(readings, SERIES_KEYS, longest, expected)
    return replace_outliers_with_median(
        quartiles_df.select(
            "*", *to_aliased_columns(**_series_fence_exprs(iqr_multiplier))
        )
    )


def repair_against_recent(
    readings: DataFrame,
    iqr_multiplier: float = RECENT_IQR_MULTIPLIER,
    longest: int | None = None,
) -> DataFrame:
    """Replace spikes in continuous values, using a trailing window of one tenth of the series.

    The fences are ``iqr_multiplier`` IQRs either side of the rolling median.
    """
    quartiles_df = with_rolling_quartiles(readings, longest=longest)
    return replace_outliers_with_median(
        quartiles_df.select(
            "*", *to_aliased_columns(**_recent_fence_exprs(iqr_multiplier))
        )
    )


def _build_discrete_lookup(
    readings: DataFrame, stats: ReadingStats, added: DataFrame
) -> LookupTable:
    """Build a per-variable ``is_discrete`` lookup from ``stats`` that predate the ``added`` values.

    Each added value may or may not increase the distinct count. A variable is recounted only if
    that could change its classification.
    """

    def to_lookup(flags_df: DataFrame) -> LookupTable:
        counts = {
            "discrete": "count_if(is_discrete)",
            "continuous": "count_if(NOT is_discrete)",
        }
        return LookupTable(
            flags_df.select("variable", "is_discrete"), ["variable"], **counts
        )

    added_counts = added.groupBy("variable").agg(count_distinct("value").alias("more"))
    if_none_new = is_discrete("distinct_values", "row_count")
    if_all_new = is_discrete(col("distinct_values") + zeroifnull("more"), "row_count")
    variable_counts = stats.variables.join(added_counts, "variable", "left")
    lookup = to_lookup(
        variable_counts.withColumn(
            "is_discrete", when(if_none_new == if_all_new, if_all_new)
        )
    )
    if lookup.measured.discrete + lookup.measured.continuous == lookup.measured.rows:
        return lookup
    ambiguous = lookup.table.filter("is_discrete IS NULL")
    recounted = flag_discrete_variables(
        join_lookup(readings, ambiguous, ["variable"], "left_semi")
    )
    return to_lookup(lookup.table.dropna().unionByName(recounted.drop("row_count")))


def repair_outliers(
    readings: DataFrame,
    stats: ReadingStats | None = None,
    added: DataFrame | None = None,
) -> DataFrame:
    """Replace outliers, using whole-series fences for discrete variables and rolling ones otherwise.

    Adds ``is_discrete``, ``original`` and ``repaired``. Passing precomputed ``stats`` saves a scan;
    ``added`` then holds the rows whose values were filled in since. Short series of both types are
    processed together in one pass and one shuffle.
    """
    stats = stats or collect_reading_stats(readings)
    discrete_lookup = _build_discrete_lookup(
        readings, stats, readings.limit(0) if added is None else added
    )
    output_cols = [
        *map(quoted, readings.columns),
        "is_discrete",
        "original",
        "repaired",
    ]
    classified = discrete_lookup.join(readings, "inner")
    if not discrete_lookup.measured.continuous:
        repaired = repair_against_series(
            classified, longest=stats.longest, expected=stats.rows
        )
        return repaired.select(output_cols)

    short_series, long_series = split_by_group_size(
        classified, SERIES_KEYS, stats.longest, stats.series
    )
    series_fences = _series_fence_exprs(SERIES_IQR_MULTIPLIER)
    recent_fences = _recent_fence_exprs(RECENT_IQR_MULTIPLIER)
    fences = {
        name: f"if(is_discrete, {series_fences[name]}, {recent_fences[name]})"
        for name in series_fences
    }
    quartiles_df = with_short_series_quartiles(
        short_series, whole_if="is_discrete", expected=stats.rows
    )
    result = replace_outliers_with_median(
        quartiles_df.select("*", *to_aliased_columns(**fences))
    ).select(output_cols)
    if long_series is None:
        return result

    long_series = materialize(long_series)
    discrete, continuous = run_concurrently(
        readings.sparkSession,
        lambda: repair_against_series(long_series.filter("is_discrete")),
        lambda: repair_against_recent(long_series.filter("NOT is_discrete")),
    )
    return result.union(discrete.select(output_cols)).union(
        continuous.select(output_cols)
    )
