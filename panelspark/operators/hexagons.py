"""Hexagonal binning (hexbin) of two-dimensional data."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from panelspark.functions.columns import to_aliased_columns
from panelspark.operators.pairs import join_on_timestamp
from panelspark.operators.selection import (
    filter_complete_rows,
    filter_observed_values,
    filter_by_variables,
)
from panelspark.study import AROUSAL, CELL_KEYS, VALENCE
from panelspark.workspace import materialize

# A constant axis is extended by a fixed margin at each end. The x axis is always padded by a
# fraction of its width so that its minimum and maximum fall inside the grid.
_CONSTANT_AXIS_MARGIN = 0.1
_HORIZONTAL_PADDING = 1e-9


def _compute_axis_extent(
    low: float | None, high: float | None, padding: float
) -> tuple[float, float]:
    """Return the start and width of the padded axis."""
    if low == high:
        centre = low or 0.0
        low = centre - _CONSTANT_AXIS_MARGIN
        high = centre + _CONSTANT_AXIS_MARGIN
    margin = padding * (high - low)
    return low - margin, (high + margin) - (low - margin)


def _round_half_even_sql(expr: str) -> str:
    """Build SQL that rounds half to even, tolerating floating-point error around the midpoint."""
    midpoint_sql = f"floor({expr}) + 0.5D"
    return f"rint(if(abs({expr} - ({midpoint_sql})) <= 1e-12, {midpoint_sql}, {expr}))"


def compute_hexbin_counts(
    points: DataFrame, x: str, y: str, weight: str | None = None, grid_columns: int = 15
) -> DataFrame:
    """Count the points ``n`` in each non-empty hexagon of a grid ``grid_columns`` wide.

    Centres lie on two rectangular lattices, one offset by half a cell, and each point is assigned
    to the nearer of its two candidates. ``hex_x`` and ``hex_y`` give a centre's grid position in
    half cells, and the columns ``x`` and ``y`` give its coordinates.
    """
    grid_rows = int(grid_columns / math.sqrt(3))
    counts_df = materialize(
        filter_complete_rows(points, [x, y])
        .groupBy(x, y)
        .agg(F.sum(weight or lit(1)).alias("n"))
    )
    [bounds] = counts_df.agg(F.min(x), F.max(x), F.min(y), F.max(y)).collect()
    x_start, x_width = _compute_axis_extent(*bounds[:2], padding=_HORIZONTAL_PADDING)
    y_start, y_width = _compute_axis_extent(*bounds[2:], padding=0)

    def squared_distance_sql(u: str, w: str) -> str:
        return f"pow(_u - ({u}), 2) + 3 * pow(_w - ({w}), 2)"

    base_centre = (_round_half_even_sql("_u"), _round_half_even_sql("_w"))
    offset_centre = ("floor(_u) + 0.5D", "floor(_w) + 0.5D")
    is_base_nearer_sql = (
        f"{squared_distance_sql(*base_centre)} < {squared_distance_sql(*offset_centre)}"
    )
    hex_x, hex_y = (
        f"int(2 * if({is_base_nearer_sql}, {a}, {b}))"
        for a, b in zip(base_centre, offset_centre)
    )
    return (
        counts_df.select(
            ((col(x) - x_start) / x_width * grid_columns).alias("_u"),
            ((col(y) - y_start) / y_width * grid_rows).alias("_w"),
            "n",
        )
        .groupBy(*to_aliased_columns(hex_x=hex_x, hex_y=hex_y))
        .agg(
            (x_start + col("hex_x") / (2 * grid_columns) * x_width).alias(x),
            (y_start + col("hex_y") / (2 * grid_rows) * y_width).alias(y),
            F.sum("n").alias("n"),
        )
    )


def compute_circumplex_hexbins(observations: DataFrame) -> DataFrame:
    """Compute hexbin counts for valence and arousal ratings recorded at the same time.

    Duplicate ratings are aggregated before the join and their counts multiplied, which avoids
    generating a row for every individual pair.
    """
    ratings = filter_observed_values(
        filter_by_variables(observations, AROUSAL, VALENCE)
    )
    pairs_df = join_on_timestamp(
        ratings.groupBy(*CELL_KEYS, "value").count(), carry=["count"]
    )
    weighted_df = pairs_df.withColumn("pairs", F.expr("arousal_count * valence_count"))
    return compute_hexbin_counts(weighted_df, "valence", "arousal", weight="pairs")
