"""Numeric expressions for missing values, floating-point error and outlier bounds."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    lit,
    skewness,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from panelspark.functions.columns import ColumnOrName, as_column

# Differences below this are floating-point noise from averaging and interpolating.
TOLERANCE = 1e-9


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinity with null, so that missing values are always null."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def snap_to_zero(value: ColumnOrName, tolerance: float = TOLERANCE) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with exactly 0."""
    value = as_column(value)
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def is_outside_bounds(
    value: ColumnOrName, low: ColumnOrName, high: ColumnOrName
) -> Column:
    """Return whether the value is out of bounds by more than ``TOLERANCE``.

    A comparison with a null value or bound counts as false.
    """
    value = as_column(value)
    excess = greatest(as_column(low) - value, value - as_column(high))
    return coalesce(excess > TOLERANCE, lit(False))


def sample_std(value: ColumnOrName) -> Column:
    """Aggregate: return the sample standard deviation.

    The result is null for fewer than two values and exactly 0 for constant input.
    """
    value = as_column(value)
    stddev = when(F.min(value) == F.max(value), 0.0).otherwise(stddev_samp(value))
    return when(count(value) > 1, stddev)


def sample_skewness(value: ColumnOrName) -> Column:
    """Aggregate: return the bias-corrected skewness.

    The result is null for fewer than three values and 0 for constant input.
    """
    value = as_column(value)
    n = count(value).cast("double")
    corrected = try_divide(skewness(value) * sqrt(n * (n - 1)), n - 2)
    return when(n >= 3, when(F.min(value) == F.max(value), 0.0).otherwise(corrected))
