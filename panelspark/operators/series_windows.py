"""Lag, lead and trailing time window operators that scale to series of any length."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    desc,
    explode,
    expr,
    lag,
    lit,
    struct,
    try_divide,
    var_pop,
)

from panelspark import settings
from panelspark.functions.columns import to_aliased_columns, quoted
from panelspark.operators.ordering import split_groups_into_chunks
from panelspark.operators.skew import (
    join_lookup,
    repartition_by_keys,
    split_and_count,
    split_by_group_size,
)
from panelspark.study import SERIES_KEYS, TIME_ORDER

FIVE_DAYS = timedelta(days=5)

_ENTERING_VALUE_EXPR = "if(_enters, _value, NULL)"
_EXPIRING_VALUE_EXPR = "if(_enters, NULL, _value)"


def with_shifted_values(
    df: DataFrame,
    offsets: Mapping[str, int],
    keys: Sequence[str] = SERIES_KEYS,
    order_by: Sequence[str] = TIME_ORDER,
    value: str = "value",
    longest: int | None = None,
) -> DataFrame:
    """Add a lag column for each entry of ``offsets``, or a lead column if the offset is negative.

    Rows with a null value still count towards the offset. Oversized series are split into chunks,
    each padded with copies of the boundary rows it needs from its neighbours.
    """

    def build_lag_columns(*partition_by: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return {
            name: lag(value, offset).over(window) for name, offset in offsets.items()
        }

    small_df, large_df = split_by_group_size(df, keys, longest)
    result_df = small_df.withColumns(build_lag_columns(*keys))
    if large_df is None:
        return result_df

    chunk_size = settings.group_rows(df.sparkSession)
    min_offset = min(0, *offsets.values())
    max_offset = max(0, *offsets.values())
    target_chunks_sql = f"sequence((_row + {min_offset}) div {chunk_size}, (_row + {max_offset}) div {chunk_size})"
    chunked_df = (
        split_groups_into_chunks(large_df, keys, order_by)
        .withColumn("_reader", explode(expr(target_chunks_sql)))
        .withColumns(build_lag_columns(*keys, "_reader"))
        .filter("_reader = _piece")
    )
    return result_df.unionByName(chunked_df.drop("_row", "_piece", "_reader"))


def with_trailing_stats(
    df: DataFrame,
    duration: timedelta = FIVE_DAYS,
    keys: Sequence[str] = SERIES_KEYS,
    order_by: Sequence[str] = TIME_ORDER,
    value: str = "value",
    longest: int | None = None,
    expected: int = 0,
) -> DataFrame:
    """Add ``n``, ``mean`` and the sample ``std`` of the values in each row's trailing window.

    ``order_by`` is the time column followed by its tie-breakers. The window frame contains the
    current row and the preceding rows that are less than ``duration`` older. See
    :func:`split_and_count` for ``longest`` and ``expected``.

    Spark recomputes a sliding frame for every row, which is quadratic for a dense series. Instead,
    time is bucketed into blocks of length ``duration`` and each value emits two events: an entry
    event, and an expiry event in the next block. A row's frame consists of the values that have
    entered so far in its block plus those that have yet to expire in it. Both are cumulative
    aggregates, so the cost is linear. Nothing is subtracted, so a spike leaves no floating-point
    error in later frames.
    """
    time_col, *tie_breakers = order_by
    interval_sql = f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECOND"
    block_keys = [*keys, "_block"]
    # Expiry events sort first at equal timestamps, which excludes rows exactly ``duration`` old.
    event_order = ["_at", "_enters", *tie_breakers]

    def explode_events(series_df: DataFrame) -> DataFrame:
        event_time_sql = (
            f"if(_enters, {quoted(time_col)}, {quoted(time_col)} + {interval_sql})"
        )
        return series_df.selectExpr(
            "*", "explode(array(true, false)) AS _enters"
        ).selectExpr(
            "*",
            f"{event_time_sql} AS _at",
            f"({event_time_sql} - TIMESTAMP_NTZ '0001-01-01') div {interval_sql} AS _block",
            f"{quoted(value)} AS _value",
        )

    # Shuffle small series before the explode doubles their rows. They stay partitioned by series.
    small_df, small_count, large_df, _ = split_and_count(df, keys, longest, expected)
    stats_dfs = [
        _compute_block_stats(
            explode_events(repartition_by_keys(small_df, keys, small_count)),
            block_keys,
            event_order,
        )
    ]
    if large_df is not None:
        sparse_df, sparse_count, dense_df, _ = split_and_count(
            explode_events(large_df), block_keys
        )
        stats_dfs.append(
            _compute_block_stats(
                repartition_by_keys(sparse_df, block_keys, sparse_count),
                block_keys,
                event_order,
            )
        )
        if dense_df is not None:
            stats_dfs.append(
                _compute_split_block_stats(dense_df, block_keys, event_order)
            )
    columns = [*map(quoted, df.columns), "n", "mean", "std"]
    return reduce(DataFrame.union, (stats_df.select(columns) for stats_df in stats_dfs))


def _with_partial_moments(
    events_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the entry events with cumulative moments of the entered and unexpired values."""
    desc_window = _cumulative_window(keys, [desc(name) for name in order_by])
    asc_window = _cumulative_window(keys, order_by)
    return (
        events_df.withColumn(
            "_unexpired", _compute_moments(_EXPIRING_VALUE_EXPR, desc_window)
        )
        .filter("_enters")
        .withColumn("_entered", _compute_moments(_ENTERING_VALUE_EXPR, asc_window))
    )


def _compute_block_stats(
    events_df: DataFrame, block_keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return _with_partial_moments(events_df, block_keys, order_by).select(
        "*", *_merge_moments("_unexpired", "_entered")
    )


def _compute_split_block_stats(
    events_df: DataFrame, block_keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Compute trailing stats for blocks too large for one task by splitting them into chunks.

    Each chunk merges in the values that enter in earlier chunks or expire in later ones.
    """
    chunk_keys = [*block_keys, "_piece"]
    chunked_df = split_groups_into_chunks(events_df, block_keys, order_by)
    chunk_moments_df = chunked_df.groupBy(*chunk_keys).agg(
        _compute_moments(_ENTERING_VALUE_EXPR).alias("_earlier"),
        _compute_moments(_EXPIRING_VALUE_EXPR).alias("_later"),
    )
    chunk_moments_df = _merge_preceding_moments(
        chunk_moments_df, "_earlier", _cumulative_window(block_keys, ["_piece"], end=-1)
    )
    chunk_moments_df = _merge_preceding_moments(
        chunk_moments_df,
        "_later",
        _cumulative_window(block_keys, [desc("_piece")], end=-1),
    )
    joined_df = join_lookup(
        _with_partial_moments(chunked_df, chunk_keys, order_by),
        chunk_moments_df,
        chunk_keys,
    )
    return joined_df.select(
        "*", *_merge_moments("_unexpired", "_entered", "_earlier", "_later")
    )


def _cumulative_window(
    partition_by: Sequence[str], order_by: Sequence[Column | str], end: int = 0
) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, end)


def _compute_moments(value_sql: str, window: WindowSpec | None = None) -> Column:
    """Build a struct of mergeable statistics over ``window``, or over the group if it is None."""
    value = expr(value_sql)
    aggregates = {
        "n": count,
        "total": F.sum,
        "variance": var_pop,
        "low": F.min,
        "high": F.max,
    }
    return struct(
        *(
            (
                aggregate(value) if window is None else aggregate(value).over(window)
            ).alias(name)
            for name, aggregate in aggregates.items()
        )
    )


def _merge_moments(*moment_cols: str) -> list[Column]:
    """Merge several :func:`_compute_moments` columns into ``n``, ``mean`` and ``std``."""
    n = " + ".join(f"{col}.n" for col in moment_cols)
    total = " + ".join(f"coalesce({col}.total, 0)" for col in moment_cols)
    mean = f"try_divide({total}, {n})"
    sum_of_squares = " + ".join(
        f"if({col}.n = 0, 0,"
        f" {col}.n * ({col}.variance + pow(try_divide({col}.total, {col}.n) - {mean}, 2)))"
        for col in moment_cols
    )
    min_value = f"least({', '.join(f'{col}.low' for col in moment_cols)})"
    max_value = f"greatest({', '.join(f'{col}.high' for col in moment_cols)})"
    return to_aliased_columns(
        n=n,
        mean=f"if({min_value} = {max_value}, {min_value}, {mean})",
        std=f"CASE WHEN {n} < 2 THEN NULL WHEN {min_value} = {max_value} THEN 0"
        f" ELSE sqrt(try_divide({sum_of_squares}, {n} - 1)) END",
    )


def _merge_preceding_moments(
    moments_df: DataFrame, moment_col: str, preceding_window: WindowSpec
) -> DataFrame:
    """Replace a :func:`_compute_moments` column with the merged moments of the preceding rows.

    Each row contributes its own sum of squares, plus a correction for the difference between its
    mean and the running mean (Chan, Golub and LeVeque, 1983).
    """
    sum_of_squares_increment = expr(
        f"{moment_col}.n * {moment_col}.variance + coalesce("
        f"pow(try_divide({moment_col}.total, {moment_col}.n) - try_divide(_total, _n), 2)"
        f" * _n * try_divide({moment_col}.n, _n + {moment_col}.n), 0)"
    )
    merged_moments = struct(
        F.col("_n").alias("n"),
        F.col("_total").alias("total"),
        try_divide(F.sum(sum_of_squares_increment).over(preceding_window), "_n").alias(
            "variance"
        ),
        F.min(f"{moment_col}.low").over(preceding_window).alias("low"),
        F.max(f"{moment_col}.high").over(preceding_window).alias("high"),
    )
    running_totals = {
        "_n": coalesce(F.sum(f"{moment_col}.n").over(preceding_window), lit(0)),
        "_total": F.sum(f"{moment_col}.total").over(preceding_window),
    }
    return (
        moments_df.withColumns(running_totals)
        .withColumn(moment_col, merged_moments)
        .drop("_n", "_total")
    )
