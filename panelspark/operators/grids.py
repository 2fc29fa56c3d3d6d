"""Cross joins for reports that list every combination, including those absent from the data.

Rows are repartitioned first and then joined to the other side by row number, so neither side has
to fit in a single task or be collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from panelspark.operators.ordering import with_global_row_number
from panelspark.operators.skew import LookupTable


def _join_partners(df: DataFrame, lookup: LookupTable, count: int | str) -> DataFrame:
    """Join each row of ``df`` to the first ``count`` rows of ``lookup``."""
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    left_df = df.filter(f"{count} > 0").repartition(num_partitions)
    left_df = left_df.withColumn("_partner", expr(f"explode(sequence(1L, {count}))"))
    return lookup.join(left_df, "inner").drop("_partner")


def cross_join_by_key(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Cross join ``left_df`` with ``right_df``. ``key`` must be unique in ``right_df``."""
    lookup = LookupTable(
        with_global_row_number(right_df, key, "_partner"), ["_partner"]
    )
    return _join_partners(left_df, lookup, lookup.measured.rows)


def build_lower_triangle_pairs(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all row pairs as structs ``a`` and ``b``, where ``a`` has the larger unique ``key``."""
    numbered_df = with_global_row_number(df, key, "_place").select(
        struct(*df.columns).alias("a"), "_place"
    )
    lookup = LookupTable(numbered_df.toDF("b", "_partner"), ["_partner"])
    return _join_partners(numbered_df, lookup, "_place - 1").select("a", "b")
