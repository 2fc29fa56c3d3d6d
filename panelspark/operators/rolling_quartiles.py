"""Exact rolling quartiles over a trailing window frame sized relative to its series.

By default, the frame is a tenth of the series. Spark's window frames cannot vary in length and
would each be sorted separately, so Spark partitions and sorts the rows, and NumPy computes the
quartiles for all frames in a task at once.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, least
from pyspark.sql.types import StructType

from panelspark import settings
from panelspark.functions.columns import to_aliased_columns, quoted
from panelspark.operators.ordering import (
    with_global_row_number,
    with_distributed_group_row_number,
)
from panelspark.operators.quartiles import QUARTILES
from panelspark.operators.range_selection import (
    RANGE_QUARTILES_SCHEMA,
    compute_range_quartiles,
)
from panelspark.operators.skew import join_lookup, group_round_robin, split_and_count
from panelspark.operators.sorted_groups import map_sorted_groups, extend_schema
from panelspark.study import SERIES_KEYS, TIME_ORDER
from panelspark.workspace import materialize_and_measure


@dataclass(frozen=True)
class FrameSizeRule:
    """Sizes a window frame as ``max(shortest, series rows // divisor)`` rows."""

    shortest: int = 5
    divisor: int = 10

    def sql(self, size_col: str) -> str:
        """Return a SQL expression for the frame length, given the series size in ``size_col``."""
        return f"greatest({self.shortest}L, {size_col} div {self.divisor})"

    def lengths(self, series_sizes: np.ndarray) -> np.ndarray:
        """Return the frame length for each series size."""
        return np.maximum(self.shortest, series_sizes // self.divisor)


DEFAULT_FRAME_RULE = FrameSizeRule()


def with_rolling_quartiles(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    order_by: Sequence[str] = TIME_ORDER,
    frame: FrameSizeRule = DEFAULT_FRAME_RULE,
    longest: int | None = None,
    expected: int = 0,
) -> DataFrame:
    """Add ``frame_rows`` and the ``n``, ``q1``, ``median`` and ``q3`` of each row's frame.

    The frame is the ``frame_rows`` rows ending at the current row, truncated at the start of the
    series. Rows with a null ``value`` count towards the series and frame lengths, but not ``n``.
    ``longest`` and ``expected`` are passed to :func:`split_and_count`.
    """
    short_df, short_count, long_df, long_count = split_and_count(
        df, keys, longest, expected
    )
    result = with_short_series_quartiles(
        short_df, keys, order_by, frame, expected=short_count
    )
    if long_df is None:
        return result
    return result.unionByName(
        _compute_quartiles_distributed(
            long_df, keys, order_by, frame, result.schema, long_count
        )
    )


def with_short_series_quartiles(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    order_by: Sequence[str] = TIME_ORDER,
    frame: FrameSizeRule = DEFAULT_FRAME_RULE,
    whole_if: str | None = None,
    expected: int = 0,
) -> DataFrame:
    """Add the :func:`with_rolling_quartiles` columns for series known to fit in a single task.

    Rows where the Boolean column ``whole_if`` is true get the quartiles of the entire series.
    """
    schema = extend_schema(df, f"frame_rows bigint, {RANGE_QUARTILES_SCHEMA}")
    compute_quartiles = partial(
        _compute_quartiles_in_memory, frame=frame, whole_if=whole_if
    )
    return map_sorted_groups(df, keys, order_by, compute_quartiles, schema, expected)


def _compute_quartiles_in_memory(
    table: pa.Table,
    group_offsets: np.ndarray,
    frame: FrameSizeRule,
    whole_if: str | None,
) -> pa.Table:
    """Compute the quartiles of every frame in a batch of complete, sorted series."""
    sizes = np.diff(group_offsets)
    frame_rows = np.repeat(frame.lengths(sizes), sizes)
    series_starts = np.repeat(group_offsets[:-1], sizes)
    stops = np.arange(1, len(table) + 1)
    starts = np.maximum(series_starts, stops - frame_rows)
    if whole_if is not None:
        series_bounds = series_starts, np.repeat(group_offsets[1:], sizes)
        starts, stops = np.where(
            table[whole_if].to_numpy(), series_bounds, (starts, stops)
        )
    quartiles = compute_range_quartiles(table["value"].to_numpy(), starts, stops)
    input_columns = dict(zip(table.column_names, table.columns))
    return pa.table({**input_columns, "frame_rows": frame_rows, **quartiles})


def _compute_quartiles_distributed(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    frame: FrameSizeRule,
    schema: StructType,
    expected: int,
) -> DataFrame:
    """Compute rolling quartiles for series where even a single frame may not fit in a task.

    Each series is split into chunks by time and buckets by value, with one task per chunk. All
    frames in a chunk share a core of earlier chunks and differ only at their edges: the chunk
    itself, and the rows that expire as the frame slides across it. A task receives all edge rows.
    From the core, it receives only the buckets that may contain a quartile, plus one weighted
    representative row for each remaining bucket. Each row is therefore replicated only a few times
    on average, and a task's input grows with the square root of the series length.

    Chunks and buckets have ``_step`` rows, and a frame spans ``_reach`` full chunks.
    """
    passthrough_cols = [*df.columns, "frame_rows"]

    def compute_chunk_quartiles(table: pa.Table) -> pa.Table:
        table = table.sort_by("_position")
        positions = table["_position"].to_numpy()
        chunk_indices = np.flatnonzero(table["frame_rows"].is_valid().to_numpy())
        chunk = table.take(chunk_indices)
        starts = np.searchsorted(
            positions, positions[chunk_indices] - chunk["frame_rows"].to_numpy() + 1
        )
        values = table["value"].to_numpy()
        weights = table["_weight"].to_numpy()
        quartiles = compute_range_quartiles(values, starts, chunk_indices + 1, weights)
        return pa.table(
            {**{name: chunk[name] for name in passthrough_cols}, **quartiles}
        )

    target_chunk_size = (
        f"greatest({settings.group_rows(df.sparkSession) // 8}, 2 * sqrt(_size))"
    )
    # Sort by time last so that the rows near a quartile stay distributed across all tasks.
    ranked_by_value = with_global_row_number(
        df, [*keys, "value", *order_by], "_value_place", expected=expected
    )
    bucketed = (
        with_distributed_group_row_number(
            ranked_by_value, keys, order_by, "_position", "_size", expected
        )
        .withColumn("frame_rows", expr(frame.sql("_size")))
        .withColumn(
            "_step", expr(f"frame_rows div ceil(frame_rows / {target_chunk_size})")
        )
        .select(
            "*",
            *to_aliased_columns(
                _chunk="(_position - 1) div _step",
                _last_chunk="(_size - 1) div _step",
                _reach="frame_rows div _step",
                _bucket="_value_place div _step",
                _weight="1L",
            ),
        )
    )
    non_null_df = bucketed.filter("value IS NOT NULL")
    core_buckets, metrics = materialize_and_measure(
        _summarize_core_buckets(non_null_df, keys),
        sent="coalesce(sum(if(_may_hold_quartile, _core, 1)), 0)",
    )

    context_cols = [*keys, "_task", "_position", "value", "_weight"]
    chunk_rows = bucketed.select(
        *map(quoted, passthrough_cols),
        "_position",
        "_weight",
        *to_aliased_columns(_task="_chunk"),
    )
    expiring_rows = non_null_df.withColumn(
        "_task", expr("explode(array(_chunk + _reach, _chunk + _reach + 1))")
    ).filter("_task <= _last_chunk AND _task * _step < _position + frame_rows - 1")
    candidate_keys = core_buckets.filter("_may_hold_quartile").select(
        *keys,
        "_task",
        "_bucket",
        *to_aliased_columns(
            _chunk="explode(sequence(greatest(0, _task - _reach + 1), _task - 1))"
        ),
    )
    candidate_rows = join_lookup(
        non_null_df, candidate_keys, [*keys, "_bucket", "_chunk"], "inner"
    )
    representatives = core_buckets.filter("NOT _may_hold_quartile").withColumns(
        {"_position": expr("_task * _step"), "_weight": col("_core")}
    )
    context_rows = expiring_rows.select(context_cols).union(
        candidate_rows.select(context_cols)
    )
    task_input = chunk_rows.unionByName(
        context_rows.union(representatives.select(context_cols)),
        allowMissingColumns=True,
    )
    # Excluding core rows, each row goes to its own chunk and at most two chunks where it expires.
    chunks = group_round_robin(task_input, keys, "_task", 3 * expected + metrics.sent)
    return chunks.applyInArrow(compute_chunk_quartiles, schema)


def _summarize_core_buckets(non_null_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``_core`` count, a sample value and ``_may_hold_quartile`` per task and bucket.

    Derived from the row counts per chunk and bucket. A chunk is an edge for its own task, part of
    the core for subsequent tasks, and an edge again for the two tasks in which it expires.
    """
    bucket_keys = [*keys, "_bucket"]
    layout_cols = ["_step", "_reach", "_last_chunk"]
    count_deltas_expr = """stack(4,
        _chunk,              0L,     _rows,
        _chunk + 1,          _rows,  -_rows,
        _chunk + _reach,     -_rows, _rows,
        _chunk + _reach + 2, 0L,     -_rows
    ) AS (_from, _core, _edge)"""
    bucket_window = Window.partitionBy(*bucket_keys).orderBy("_from")
    counts = (
        non_null_df.groupBy(*bucket_keys, *layout_cols, "_chunk")
        .agg(*to_aliased_columns(_rows="count(*)", value="min(value)"))
        .selectExpr(*bucket_keys, *layout_cols, "value", count_deltas_expr)
        .withColumns(
            {
                "_core": F.sum("_core").over(bucket_window),
                "_edge": F.sum("_edge").over(bucket_window),
                "_until": least(lead("_from").over(bucket_window) - 1, "_last_chunk"),
            }
        )
        .filter("_core + _edge > 0 AND _from <= _until")
        .withColumn("_task", expr("explode(sequence(_from, _until))"))
    )

    task_window = Window.partitionBy(*keys, "_task").orderBy("_bucket")
    unbounded_window = task_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        "_core_through": F.sum("_core").over(task_window),
        "_edge_through": F.sum("_edge").over(task_window),
        "_core_all": F.sum("_core").over(unbounded_window),
        "_edge_all": F.sum("_edge").over(unbounded_window),
    }
    # A quartile's lower bound comes from a frame with only the low-valued edge rows, and its
    # upper bound from a frame with only the high-valued ones.
    remaining_edge_expr = "_edge_all - _edge_through + _edge"
    candidate_predicate = " OR ".join(
        f"(_core_through + _edge_through > {q}D * (_core_all + _edge_through - 1)"
        f" AND _core_through - _core < {q}D * (_core_all + {remaining_edge_expr} - 1) + 1)"
        for q in QUARTILES.values()
    )
    return (
        counts.withColumns(totals)
        .filter("_core > 0")
        .select(
            *bucket_keys,
            *layout_cols,
            "_task",
            "_core",
            "value",
            *to_aliased_columns(_may_hold_quartile=candidate_predicate),
        )
    )
