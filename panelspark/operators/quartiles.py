"""Exact and approximate quartiles per group.

The exact quantile ``q`` is at zero-based position ``q * (n - 1)`` of the sorted values, with linear
interpolation. Spark's ``percentile`` holds a group's values in memory, so it is used only on groups
that are known to be small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, percentile, percentile_approx, posexplode

from panelspark.functions.columns import to_aliased_columns, quoted
from panelspark.operators.ordering import with_running_total
from panelspark.operators.selection import select_weighted_values
from panelspark.operators.skew import (
    join_lookup,
    repartition_by_keys,
    split_and_count,
    split_by_group_size,
)
from panelspark.workspace import materialize_and_measure

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Order-preserving log-scale bucket id, with 128 buckets per power of two. Doubles span fewer than
# 2,200 powers of two, so the number of buckets is bounded for any input.
_BUCKET_EXPR = (
    "if(_value = 0, 0, int(signum(_value) * floor(128 * (log2(abs(_value)) + 1100))))"
)


def compute_group_quartiles(
    df: DataFrame,
    keys: Sequence[str],
    weight: str | None = None,
    longest: int | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute ``n``, ``q1``, ``median`` and ``q3`` of ``value`` for each group with a non-null value.

    ``weight`` names a frequency column, for pre-aggregated input. ``longest`` and ``sizes`` are
    passed to :func:`split_by_group_size`.
    """
    small_groups, large_groups = split_by_group_size(
        _prepare_weighted_values(df, keys, weight), keys, longest, sizes
    )
    ranked = _with_cumulative_weights(small_groups.drop("seq"), keys, "_value")
    if large_groups is not None:
        ranked = ranked.unionByName(_rank_quartile_candidates(large_groups, keys))
    return _interpolate_quartiles(ranked, keys)


def with_group_quartiles(
    df: DataFrame, keys: Sequence[str], longest: int | None = None, expected: int = 0
) -> DataFrame:
    """Add the group's ``q1``, ``median`` and ``q3`` to every row.

    Small groups need one shuffle. Large groups are not repartitioned; their quartiles are computed
    separately and joined back. ``longest`` and ``expected`` are passed to :func:`split_and_count`.
    """
    small_groups, small_row_count, large_groups, _ = split_and_count(
        df, keys, longest, expected
    )
    small_groups = (
        repartition_by_keys(small_groups, keys, small_row_count)
        if keys
        else small_groups
    )
    quartile_array = percentile("value", list(QUARTILES.values())).over(
        Window.partitionBy(*keys)
    )
    quartile_cols = to_aliased_columns(
        **{name: f"_quartiles[{index}]" for index, name in enumerate(QUARTILES)}
    )
    result = small_groups.withColumn("_quartiles", quartile_array).select(
        *map(quoted, df.columns), *quartile_cols
    )
    if large_groups is None:
        return result
    quartiles = _interpolate_quartiles(
        _rank_quartile_candidates(_prepare_weighted_values(large_groups, keys), keys),
        keys,
    )
    return result.unionByName(join_lookup(large_groups, quartiles.drop("n"), keys))


def _prepare_weighted_values(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    return select_weighted_values(df, keys, weight).withColumnRenamed("value", "_value")


def _interpolate_quartiles(ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Interpolate each group's quartiles. ``ranked`` must hold the values either side of each one."""
    quartiles = {}
    for name, q in QUARTILES.items():
        pos = _position(q)
        lower = f"min(_value) FILTER (WHERE _through > floor({pos}))"
        upper = f"min(_value) FILTER (WHERE _through > ceil({pos}))"
        quartiles[name] = f"{lower} + ({upper} - {lower}) * max({pos} - floor({pos}))"
    return ranked.groupBy(*keys).agg(*to_aliased_columns(n="max(_total)", **quartiles))


def _position(q: float) -> str:
    return f"{q}D * (_total - 1)"


def _with_cumulative_weights(
    df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Add each group's total weight, ``_total``, and inclusive cumulative weight, ``_through``."""
    window = Window.partitionBy(*keys).orderBy(order_by)
    weight_sum = F.sum("_weight")
    start = Window.unboundedPreceding
    return df.withColumns(
        {
            "_through": weight_sum.over(window.rowsBetween(start, Window.currentRow)),
            "_total": weight_sum.over(
                window.rowsBetween(start, Window.unboundedFollowing)
            ),
        }
    )


def _rank_quartile_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank only the values that could determine a quartile of a large group.

    A histogram, partially aggregated before the shuffle, identifies the buckets that contain the
    quartile positions and the number of values below each. Only those buckets are then sorted.
    """
    bucket_keys = [*keys, "_bucket"]
    bucketed = df.withColumn("_bucket", expr(_BUCKET_EXPR))
    histogram = bucketed.groupBy(*bucket_keys).agg(F.sum("_weight").alias("_weight"))
    contains_quartile = " OR ".join(
        f"(_through > floor({pos}) AND _through - _weight <= ceil({pos}))"
        for pos in map(_position, QUARTILES.values())
    )
    candidate_buckets = (
        _with_cumulative_weights(histogram, keys, "_bucket")
        .filter(contains_quartile)
        .select(
            *bucket_keys, "_total", *to_aliased_columns(_below="_through - _weight")
        )
    )
    value_counts, metrics = materialize_and_measure(
        join_lookup(bucketed, candidate_buckets, bucket_keys, "inner")
        .groupBy(*bucket_keys, "_total", "_below", "_value")
        .agg(F.sum("_weight").alias("_weight"))
    )
    ranked = with_running_total(
        value_counts, bucket_keys, ["_value"], "_weight", "_within", metrics.rows
    )
    return ranked.select(
        *keys,
        "_value",
        "_weight",
        "_total",
        *to_aliased_columns(_through="_below + _within"),
    )


def approximate_quartiles(
    df: DataFrame, keys: Sequence[str], value_col: str = "value", accuracy: int = 5000
) -> DataFrame:
    """Estimate quartiles in one pass with a mergeable sketch.

    Returns one row per group and ``pct`` (25, 50 and 75). An estimate's rank error is at most
    ``n / accuracy``, where ``n`` is the number of values in the group.
    """
    probabilities = list(QUARTILES.values())
    return (
        df.filter(f"{quoted(value_col)} IS NOT NULL")
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            percentile_approx(value_col, probabilities, accuracy).alias("_all"),
        )
        .select(*keys, "n", posexplode("_all").alias("_index", "estimate"))
        .select(*keys, *to_aliased_columns(pct="25 * (_index + 1)"), "n", "estimate")
    )
