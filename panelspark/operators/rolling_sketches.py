"""Approximate rolling quartiles for series too long to process exactly at a reasonable cost."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelspark.functions.columns import to_aliased_columns, quoted
from panelspark.operators.ordering import with_distributed_group_row_number
from panelspark.operators.quartiles import QUARTILES
from panelspark.operators.range_selection import compute_range_quartiles
from panelspark.operators.rolling_quartiles import (
    DEFAULT_FRAME_RULE,
    with_rolling_quartiles,
)
from panelspark.operators.skew import LookupTable, split_by_group_size
from panelspark.operators.sorted_groups import extend_schema
from panelspark.study import SERIES_KEYS, TIME_ORDER

# Rank error budget, as a fraction of a frame's values: half a sketch step (0.78%), the sketch's
# own error (0.1%), and three quarters of the uncertain values at the frame boundaries (1.07%).
_SKETCH_POINTS = 64
_SKETCH_ACCURACY = 1000
_MIN_CERTAIN_TO_UNCERTAIN_RATIO = 70
_BLOCKS_PER_FRAME = 256


def with_approx_rolling_quartiles(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    order_by: Sequence[str] = TIME_ORDER,
    exact_rows: int = 100_000,
) -> DataFrame:
    """Approximate :func:`with_rolling_quartiles` to within 2% rank error, omitting ``n``.

    Long series are split into small blocks, each summarized by a quantile sketch, and all rows in
    a block share one estimate. This needs a single sort, and the number of blocks grows
    logarithmically with the series length. Series with at most ``exact_rows`` rows are computed
    exactly, as are those whose runs of nulls are too long to guarantee the error bound. The result
    does not depend on Spark configuration.
    """
    output_cols = [*map(quoted, df.columns), "frame_rows", *QUARTILES]
    short_df, long_df = split_by_group_size(df, keys, limit=exact_rows)
    result = with_rolling_quartiles(
        short_df, keys, order_by, longest=exact_rows
    ).select(output_cols)
    if long_df is None:
        return result

    # Block sizes are powers of two and grow with the frame until it reaches its full length.
    max_block_size = (
        f"greatest(1, least(_position - 1, frame_rows) div {_BLOCKS_PER_FRAME})"
    )
    block_start = f"_position - (_position - 1) % shiftleft(1L, length(bin({max_block_size})) - 1)"
    blocked_df = (
        with_distributed_group_row_number(long_df, keys, order_by, "_position", "_size")
        .withColumn("frame_rows", expr(DEFAULT_FRAME_RULE.sql("_size")))
        .withColumn("_block", expr(block_start))
    )
    block_estimates = LookupTable(
        _estimate_block_quartiles(blocked_df, keys),
        [*keys, "_block"],
        all_trusted="bool_and(_trusted)",
    )
    approx_df = block_estimates.join(blocked_df, "inner")
    if not block_estimates.measured.all_trusted:
        fallback_df = approx_df.filter("NOT _trusted").select(*map(quoted, df.columns))
        result = result.union(
            with_rolling_quartiles(fallback_df, keys, order_by).select(output_cols)
        )
    return result.union(approx_df.filter("_trusted").select(output_cols))


def _estimate_block_quartiles(blocked_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate each block's frame quartiles and flag whether its series meets the error bound."""
    block_keys = [*keys, "_block"]

    def estimate_series_quartiles(series: pa.Table) -> pa.Table:
        series = series.sort_by("_block")
        first_pos, last_pos, n, frame_rows = (
            series[name].to_numpy() for name in ("_block", "_last", "_n", "frame_rows")
        )
        cumulative_counts = np.concatenate([[0], np.cumsum(n)])
        block_indices = np.arange(len(series))
        first_overlapping = np.searchsorted(last_pos, first_pos - frame_rows + 1)
        first_contained = np.searchsorted(first_pos, last_pos - frame_rows + 1)
        certain_counts = (
            cumulative_counts[block_indices + (first_pos == last_pos)]
            - cumulative_counts[first_contained]
        )
        uncertain_counts = (
            cumulative_counts[block_indices + 1]
            - cumulative_counts[first_overlapping]
            - certain_counts
        )
        within_error_bound = np.all(
            uncertain_counts * _MIN_CERTAIN_TO_UNCERTAIN_RATIO <= certain_counts
        )

        quartiles = compute_range_quartiles(
            pc.list_flatten(series["_sketch"]).to_numpy(),
            first_contained * _SKETCH_POINTS,
            (block_indices + 1) * _SKETCH_POINTS,
            np.repeat(n, _SKETCH_POINTS),
        )
        return pa.table(
            {
                **{name: series[name] for name in block_keys},
                **{name: quartiles[name] for name in QUARTILES},
                "_trusted": np.full(len(series), within_error_bound),
            }
        )

    probabilities = ", ".join(
        f"{(point + 0.5) / _SKETCH_POINTS}D" for point in range(_SKETCH_POINTS)
    )
    sketch_expr = (
        f"percentile_approx(value, array({probabilities}), {_SKETCH_ACCURACY})"
    )
    extra_fields = "q1 double, median double, q3 double, _trusted boolean"
    return (
        blocked_df.groupBy(*block_keys, "frame_rows")
        .agg(
            *to_aliased_columns(
                _last="max(_position)",
                _n="count(value)",
                _sketch=f"coalesce({sketch_expr}, array_repeat(0D, {_SKETCH_POINTS}))",
            )
        )
        .groupBy(*keys)
        .applyInArrow(
            estimate_series_quartiles,
            extend_schema(blocked_df.select(block_keys), extra_fields),
        )
    )
