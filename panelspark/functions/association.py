"""Correlation and regression aggregates over non-null numeric pairs.

Constant input yields null instead of raising an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_pop,
    regr_slope,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from panelspark.functions.columns import ColumnOrName, as_column
from panelspark.functions.values import TOLERANCE


def has_variation(value: ColumnOrName, tolerance: float = TOLERANCE) -> Column:
    """Aggregate: return whether the range of the values is nonzero and at least ``tolerance``."""
    value = as_column(value)
    value_range = F.max(value) - F.min(value)
    return value_range >= tolerance if tolerance else value_range > 0


def clamp_correlation(r: Column) -> Column:
    """Clamp a correlation to [-1, 1], since floating-point error can push it out of range."""
    return when(F.abs(r) > 1, signum(r)).otherwise(r)


def pearson_correlation(
    x: ColumnOrName, y: ColumnOrName, tolerance: float = TOLERANCE
) -> Column:
    """Aggregate: return the Pearson correlation, or null if either column is constant."""
    x, y = as_column(x), as_column(y)
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        has_variation(x, tolerance) & has_variation(y, tolerance), clamp_correlation(r)
    )


def linear_fit_aggregates(x: ColumnOrName, y: ColumnOrName) -> list[Column]:
    """Return ``slope`` and ``intercept`` aggregates of ``y`` on ``x``, null for constant ``x``."""
    x, y = as_column(x), as_column(y)
    slope = when(
        has_variation(x), when(has_variation(y), regr_slope(y, x)).otherwise(0.0)
    )
    return [slope.alias("slope"), (avg(y) - slope * avg(x)).alias("intercept")]
