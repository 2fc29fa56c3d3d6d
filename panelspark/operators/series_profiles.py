"""Diagnostic statistics for inspecting the IQR fences used in outlier repair."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelspark.functions.columns import to_aliased_columns
from panelspark.functions.values import snap_to_zero
from panelspark.operators.quartiles import QUARTILES, compute_group_quartiles
from panelspark.operators.rolling_quartiles import (
    DEFAULT_FRAME_RULE,
    with_rolling_quartiles,
)
from panelspark.operators.skew import LookupTable
from panelspark.session import run_concurrently
from panelspark.study import SERIES_KEYS


def compute_series_quartiles(readings: DataFrame) -> DataFrame:
    """Return the row count, non-null count, trailing frame length and exact quartiles per series."""
    counts = readings.groupBy(*SERIES_KEYS).agg(
        *to_aliased_columns(row_count="count(*)", n="count(value)")
    )
    return counts.join(
        compute_group_quartiles(readings, SERIES_KEYS).drop("n"),
        list(SERIES_KEYS),
        "left",
    ).select(
        *SERIES_KEYS,
        "row_count",
        "n",
        *to_aliased_columns(frame_rows=DEFAULT_FRAME_RULE.sql("row_count")),
        *QUARTILES
    )


def with_rolling_iqr(readings: DataFrame) -> DataFrame:
    """Add the rolling quartiles and the interquartile range, ``iqr``.

    Frames that contain only nulls fall back to the variable's overall IQR.
    """

    def build_variable_iqr_lookup() -> LookupTable:
        quartiles = compute_group_quartiles(readings, ["variable"])
        return LookupTable(
            quartiles.selectExpr("variable", "q3 - q1 AS iqr"), ["variable"]
        )

    rolling_df, iqr_lookup = run_concurrently(
        readings.sparkSession,
        lambda: with_rolling_quartiles(readings),
        build_variable_iqr_lookup,
    )
    return iqr_lookup.join(rolling_df).withColumn(
        "iqr", snap_to_zero(expr("coalesce(q3 - q1, iqr)"))
    )
