"""Simple linear regressions of daily mood on daily activity and screen time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    expr,
    inline,
    lit,
    percentile,
    struct,
    when,
)

from panelspark.functions.association import linear_fit_aggregates, pearson_correlation
from panelspark.functions.columns import to_aliased_columns
from panelspark.functions.values import snap_to_zero
from panelspark.operators.ordering import with_group_row_number
from panelspark.operators.selection import filter_complete_rows, filter_by_variables
from panelspark.operators.skew import join_lookup
from panelspark.study import ACTIVITY, MOOD, SCREEN
from panelspark.workspace import materialize

PREDICTORS = (ACTIVITY, SCREEN)

# Coefficients below this magnitude are floating-point cancellation error and are treated as 0.
_EPSILON = 1e-12


def build_daily_points(
    observations: DataFrame,
    keys: Sequence[str] = (),
    predictors: Sequence[str] = PREDICTORS,
) -> DataFrame:
    """Pair each ``predictor``'s daily mean ``x`` with ``mood_avg``, on days with rows for both.

    Uses a single conditional aggregation to avoid one join per predictor.
    """
    variable = col("variable")
    value = col("value")
    daily_aggs = [
        struct(
            lit(name).alias("predictor"),
            avg(when(variable == name, value)).alias("x"),
            bool_or(variable == name).alias("recorded"),
        )
        for name in (MOOD, *predictors)
    ]
    return (
        filter_complete_rows(
            filter_by_variables(observations, MOOD, *predictors), [*keys, "time"]
        )
        .groupBy(*keys, *to_aliased_columns(obs_date="date(time)"))
        .agg(daily_aggs[0].alias("mood"), array(*daily_aggs[1:]).alias("predictors"))
        .select("*", inline("predictors"))
        .filter("recorded AND mood.recorded")
        .select(
            *keys, "predictor", "obs_date", "x", *to_aliased_columns(mood_avg="mood.x")
        )
    )


def fit_linear_regressions(
    points: DataFrame, keys: Sequence[str], x: str, y: str
) -> DataFrame:
    """Return ``n``, ``slope``, ``intercept`` and ``r`` per group, ignoring points with nulls."""
    return (
        filter_complete_rows(points, [x, y])
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            *linear_fit_aggregates(x, y),
            pearson_correlation(x, y).alias("r"),
        )
    )


def fit_pooled_mood_regressions(points: DataFrame) -> DataFrame:
    """Add each predictor's coefficients and ``fitted`` mood to pooled :func:`build_daily_points`."""
    fits = fit_linear_regressions(points, ["predictor"], "x", "mood_avg").drop("r")
    return points.join(fits, "predictor", "left").withColumns(
        {"n": expr("coalesce(n, 0)"), "fitted": expr("intercept + slope * x")}
    )


def fit_participant_mood_regressions(observations: DataFrame) -> DataFrame:
    """Fit one regression per participant and predictor, weighting all days equally."""
    fits = fit_linear_regressions(
        build_daily_points(observations, ["id"]), ["id", "predictor"], "x", "mood_avg"
    )
    coefficients = ("slope", "intercept", "r")
    return fits.withColumns(
        {name: snap_to_zero(name, _EPSILON) for name in coefficients}
    )


def bootstrap_confidence_band(
    points: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    x: str,
    y: str,
    num_resamples: int = 1000,
    confidence: float = 0.95,
    num_grid_points: int = 100,
    seed: int = 42,
) -> DataFrame:
    """Evaluate each group's regression on an evenly spaced grid, with a percentile bootstrap band.

    Each draw hashes the seed, resample number and draw number to select a point by its row number
    under ``order_by``. The band is therefore independent of storage order and task retries.
    """
    points = filter_complete_rows(points, [x, y]).select(
        *keys, *order_by, *to_aliased_columns(_x=x, _y=y)
    )
    fits = materialize(
        points.groupBy(*keys)
        .agg(
            *to_aliased_columns(_n="count(*)", _low="min(_x)", _high="max(_x)"),
            *linear_fit_aggregates("_x", "_y"),
        )
        .filter("slope IS NOT NULL")
    )

    resample_keys = [*keys, "_resample"]
    draws = (
        fits.withColumn("_resample", expr(f"explode(sequence(1, {num_resamples}))"))
        .repartition(
            points.sparkSession.sparkContext.defaultParallelism, *resample_keys
        )
        .withColumn("_draw", expr("explode(sequence(1, _n))"))
        .withColumn("_place", expr(f"pmod(xxhash64({seed}, _resample, _draw), _n) + 1"))
        .withColumnsRenamed({"slope": "_slope", "intercept": "_intercept"})
    )
    indexed_points = with_group_row_number(points, keys, order_by, "_place").select(
        *keys, "_place", "_x", "_y"
    )
    bootstrap_fits = (
        join_lookup(draws, indexed_points, [*keys, "_place"], "inner")
        .groupBy(*resample_keys, "_low", "_high", "_slope", "_intercept")
        .agg(*linear_fit_aggregates("_x", "_y"))
    )

    last_index = num_grid_points - 1
    grid_x_expr = f"if(grid_index = {last_index}, _high, _low + grid_index * (_high - _low) / {last_index})"
    tail_prob = (1 - confidence) / 2
    return (
        bootstrap_fits.withColumn(
            "grid_index", expr(f"explode(sequence(0, {last_index}))")
        )
        .withColumn("x", expr(grid_x_expr))
        .groupBy(
            *keys,
            "grid_index",
            "x",
            *to_aliased_columns(fitted="_intercept + _slope * x"),
        )
        .agg(
            percentile(expr("intercept + slope * x"), [tail_prob, 1 - tail_prob]).alias(
                "_band"
            )
        )
        .select("*", *to_aliased_columns(band_low="_band[0]", band_high="_band[1]"))
        .drop("_band")
    )


def bootstrap_pooled_mood_bands(points: DataFrame) -> DataFrame:
    """Return the 95% :func:`bootstrap_confidence_band` for :func:`fit_pooled_mood_regressions`."""
    return bootstrap_confidence_band(
        points, ["predictor"], ["obs_date"], "x", "mood_avg"
    )
