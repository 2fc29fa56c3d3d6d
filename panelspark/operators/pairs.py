"""Join the readings of two variables on participant and timestamp.

The join is null-safe on id and time, and many-to-many for duplicate keys: two readings of one
variable and three of the other produce six pairs.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, expr, greatest, when, xxhash64

from panelspark import settings
from panelspark.functions.columns import to_aliased_columns
from panelspark.operators.selection import filter_by_variables
from panelspark.operators.skew import LookupTable
from panelspark.study import AROUSAL, VALENCE

# Maps the output column name of each join side to its variable.
CIRCUMPLEX_VARIABLES = {"arousal": AROUSAL, "valence": VALENCE}


def join_on_timestamp(
    df: DataFrame,
    carry: Sequence[str],
    sides: Mapping[str, str] = CIRCUMPLEX_VARIABLES,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join the two ``sides`` without salting, for pre-aggregated or otherwise unskewed input.

    Columns in ``carry`` are kept from both sides, prefixed with the side name, as in ``arousal_seq``.
    """

    def select_side(name: str) -> DataFrame:
        prefixed_cols = {
            f"{name}_{column}": column for column in (*carry, "id", "time", *also_on)
        }
        return filter_by_variables(df, sides[name]).select(
            *to_aliased_columns(**prefixed_cols, **{name: "value"})
        )

    left, right = sides
    join_conditions = [
        f"{left}_{key} <=> {right}_{key}" for key in ("id", "time", *also_on)
    ]
    return (
        select_side(left)
        .join(select_side(right), expr(" AND ".join(join_conditions)))
        .select(
            *(f"{name}_{column}" for column in carry for name in sides),
            *to_aliased_columns(id=f"{left}_id", time=f"{left}_time"),
            *sides,
        )
    )


def salted_join_on_timestamp(
    df: DataFrame,
    carry: Sequence[str],
    num_shards: Mapping[str, int | str],
    sides: Mapping[str, str] = CIRCUMPLEX_VARIABLES,
) -> DataFrame:
    """Run :func:`join_on_timestamp` with salting, to spread a hot key over several tasks.

    Each side is hashed on the first ``carry`` column into its ``num_shards``, which may be a SQL
    expression. Each pair of shards forms a separate join key. Also supports streaming DataFrames.
    """
    for name, variable in sides.items():
        own_shard = expr(f"array(pmod(xxhash64({carry[0]}), {num_shards[name]}))")
        all_shards = expr(f"sequence(0L, {num_shards[name]} - 1)")
        shard_ids = when(col("variable") == variable, own_shard).otherwise(all_shards)
        df = df.withColumn(f"{name}_shard", explode(shard_ids))
    return join_on_timestamp(
        df, carry, sides, also_on=[f"{name}_shard" for name in sides]
    )


def pair_readings(
    observations: DataFrame, sides: Mapping[str, str] = CIRCUMPLEX_VARIABLES
) -> DataFrame:
    """Return every pair of readings from the two ``sides``, with the value and ``seq`` of each.

    A heavily duplicated join key has a small input but a very large output, so Spark's built-in
    skew handling would not detect it. Such keys are salted into as many shards as they need.
    """
    rows_per_shard = math.isqrt(settings.group_rows(observations.sparkSession))
    readings = filter_by_variables(observations, *sides.values())
    hashed = readings.withColumn("_instant", xxhash64("id", "time"))
    side_filters = {
        name: col("variable") == variable for name, variable in sides.items()
    }
    hot_keys = LookupTable(
        hashed.groupBy("_instant")
        .agg(*(count_if(side_filters[name]).alias(f"_{name}_rows") for name in sides))
        .filter(greatest(*(f"_{name}_rows" for name in sides)) > rows_per_shard),
        ["_instant"],
        load=" + ".join(f"_{name}_rows" for name in sides),
    )
    if hot_keys.measured.rows == 0:
        return join_on_timestamp(readings, ["seq"], sides)

    num_shards = {
        name: f"greatest(1, ceil(_{name}_rows / {rows_per_shard}))" for name in sides
    }
    return salted_join_on_timestamp(hot_keys.join(hashed), ["seq"], num_shards, sides)
