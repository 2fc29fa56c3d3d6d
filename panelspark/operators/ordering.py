"""Row numbers and running totals that never shuffle a whole table or large group into one task.

Every ``order_by`` must define a total order. For readings, ending it with ``seq`` is enough.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
)

from panelspark import settings
from panelspark.functions.columns import ColumnOrName, to_aliased_columns, quoted
from panelspark.operators.skew import (
    LookupTable,
    join_lookup,
    split_by_group_size,
    estimate_num_partitions,
)
from panelspark.workspace import materialize_and_measure

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_PARTITION_STRIDE = 2**33


def range_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName], expected: int = 0
) -> DataFrame:
    """Sort globally, using :func:`estimate_num_partitions` on the ``expected`` row count."""
    if num_partitions := estimate_num_partitions(df.sparkSession, expected):
        return df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
            *order_by
        )
    return df.orderBy(*order_by)


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str = "place",
    total: str | None = None,
    expected: int = 0,
) -> DataFrame:
    """Add a 1-based global row number; ``total`` optionally names a column for the row count.

    The table is range-sorted and materialized. A row's number is its position in its partition plus
    the sizes of all preceding partitions, so only one count per partition is collected. The number
    of partitions is derived from the ``expected`` row count.
    """
    partition_id = f"int(_slot div {_PARTITION_STRIDE})"
    sorted_df = range_sort(df, order_by, expected).withColumn(
        "_slot", monotonically_increasing_id()
    )
    materialized_df, metrics = materialize_and_measure(
        sorted_df, last_partition=f"max({partition_id})"
    )
    partition_sizes = {0: metrics.rows}
    if metrics.last_partition:
        partition_sizes = dict(
            materialized_df.groupBy(expr(partition_id)).count().collect()
        )
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0) + 1)
    )
    offsets = [f"{offset}L" for offset in accumulate(ordered_sizes, initial=0)]
    columns = {
        output_col: f"array({', '.join(offsets)})[{partition_id}] + _slot % {_PARTITION_STRIDE} + 1"
    }
    if total is not None:
        columns[total] = offsets[-1]
    return materialized_df.select("*", *to_aliased_columns(**columns)).drop("_slot")


def with_distributed_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    size_col: str,
    expected: int = 0,
) -> DataFrame:
    """Add a 1-based row number within each group and the group's size, for groups of any size."""
    numbered = with_global_row_number(
        df, [*keys, *order_by], output_col, expected=expected
    )
    offsets = numbered.groupBy(*keys).agg(
        *to_aliased_columns(_before=f"min({output_col}) - 1", **{size_col: "count(*)"})
    )
    joined = join_lookup(numbered, offsets, keys, "inner")
    return joined.withColumn(output_col, expr(f"{output_col} - _before")).drop(
        "_before"
    )


def with_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str = "place",
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by ``order_by``."""
    small_groups, large_groups = split_by_group_size(df, keys)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    small_result = small_groups.withColumn(
        output_col, row_number().over(window).cast("long")
    )
    if large_groups is None:
        return small_result
    large_result = with_distributed_group_row_number(
        large_groups, keys, order_by, output_col, "_size"
    )
    return small_result.unionByName(large_result.drop("_size"))


def split_groups_into_chunks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Split groups into chunks of consecutive rows that each fit in one task.

    Adds the chunk id ``_piece``, which increases with ``order_by``, and the global row number ``_row``.
    """
    chunk_size = settings.group_rows(df.sparkSession)
    numbered = with_global_row_number(df, [*keys, *order_by], "_row")
    return numbered.withColumn("_piece", expr(f"_row div {chunk_size}"))


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_col: str,
    output_col: str,
    longest: int | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` within each group, including the current row."""

    def cumulative_sum(*partition_cols: str):
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, 0))

    small_groups, large_groups = split_by_group_size(df, keys, longest)
    small_result = small_groups.withColumn(output_col, cumulative_sum(*keys))
    if large_groups is None:
        return small_result

    chunks = split_groups_into_chunks(large_groups, keys, order_by)
    preceding_chunks = (
        Window.partitionBy(*keys)
        .orderBy("_piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_offsets = (
        chunks.groupBy(*keys, "_piece")
        .agg(F.sum(value_col).alias("_carried"))
        .withColumn(
            "_carried", coalesce(F.sum("_carried").over(preceding_chunks), lit(0))
        )
    )
    large_result = join_lookup(chunks, chunk_offsets, [*keys, "_piece"]).withColumn(
        output_col, col("_carried") + cumulative_sum(*keys, "_piece")
    )
    return small_result.unionByName(large_result.drop("_row", "_piece", "_carried"))


def with_global_row_numbers_by_group(
    df: DataFrame, keys: Sequence[str], **orderings: Sequence[ColumnOrName]
) -> DataFrame:
    """Add one global row number per named ordering, as :func:`with_global_row_number` would.

    All ``orderings`` must begin with the non-null ``keys``. A row's number is its position in its
    group plus the sizes of all preceding groups, so groups that fit in one task are shuffled only
    once for all orderings.
    """
    counts = df.groupBy(*keys).agg(
        *to_aliased_columns(row_count="count(*)", _table="0")
    )
    group_sizes, metrics = materialize_and_measure(
        counts, longest="coalesce(max(row_count), 0)"
    )
    small_groups, large_groups = split_by_group_size(
        df, keys, metrics.longest, group_sizes
    )
    for name, order_by in orderings.items():
        window = Window.partitionBy(*keys).orderBy(*order_by)
        small_groups = small_groups.withColumn(name, row_number().over(window))
        if large_groups is not None:
            large_groups = with_distributed_group_row_number(
                large_groups, keys, order_by, name, "_size"
            ).drop("_size")

    group_ends = with_running_total(
        group_sizes, ["_table"], keys, "row_count", "_end", metrics.rows
    )
    offsets = LookupTable(
        group_ends.select(*keys, "_end", *to_aliased_columns(_size="row_count")),
        keys,
        "_size",
    )
    joined = offsets.join(
        (
            small_groups
            if large_groups is None
            else small_groups.unionByName(large_groups)
        ),
        "inner",
    )
    row_numbers = {name: expr(f"_end - _size + {quoted(name)}") for name in orderings}
    return joined.withColumns(row_numbers).drop("_end", "_size")


def take_top_n(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    n: int = 5,
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows by ascending ``order_by``, numbered from 1."""
    entry = struct(struct(*order_by), struct(*map(quoted, df.columns)).alias("row"))
    return (
        df.orderBy(*order_by)
        .limit(n)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .selectExpr("posexplode(entries)")
        .selectExpr(f"pos + 1 AS {quoted(output_col)}", "col.row.*")
    )
