"""Pivot long-format observations into wide tables with one column per variable."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    when,
    xxhash64,
)

from panelspark.functions.columns import to_aliased_columns
from panelspark.operators.grids import cross_join_by_key
from panelspark.operators.selection import (
    filter_complete_rows,
    filter_by_variables,
    filter_valid_readings,
)
from panelspark.operators.skew import LookupTable, repartition_by_keys
from panelspark.study import APP_CATEGORIES, APP_FAMILY, CELL_KEYS, MOOD
from panelspark.workspace import materialize

# Pre-aggregate each timestamp across up to this many tasks, in case a stuck clock causes skew.
_NUM_SALTS = 64


class PivotResult(NamedTuple):
    """The pivoted table and the readings rejected for having a duplicate cell key."""

    wide: DataFrame
    refused: DataFrame


def pivot_readings(observations: DataFrame, variables: Sequence[str]) -> PivotResult:
    """Pivot to one row per participant and timestamp, with one column per variable.

    Rows with a duplicate cell key are ambiguous, so they are all rejected rather than averaged or
    deduplicated. One aggregation yields both the values and the counts that detect duplicates.

    Rows are shuffled in narrow form and then pivoted in partitions of a known size.
    """
    readings = filter_by_variables(filter_valid_readings(observations), *variables)
    variable_names = lit(list(variables))
    slots = range(1, len(variables) + 1)
    count_exprs = ", ".join(f"sum(if(slot = {slot}, n, 0))" for slot in slots)
    value_exprs = ", ".join(
        f"max(value) FILTER (WHERE slot = {slot})" for slot in slots
    )
    slot = array_position(variable_names, col("variable")).alias("slot")
    salt = pmod(
        xxhash64("seq" if "seq" in readings.columns else "value"), lit(_NUM_SALTS)
    )
    salted = readings.select("id", "time", slot, "value", salt.alias("salt"))
    row_count = readings.count()
    partial_aggs = (
        repartition_by_keys(salted, ["id", "time", "salt"], row_count)
        .groupBy("id", "time", "salt", "slot")
        .agg(*to_aliased_columns(n="count(*)", value="max(value)"))
    )
    by_timestamp = materialize(
        repartition_by_keys(partial_aggs.drop("salt"), ["id", "time"], row_count)
        .groupBy("id", "time")
        .agg(
            *to_aliased_columns(
                counts=f"array({count_exprs})", cells=f"array({value_exprs})"
            )
        )
    )

    columns = {
        name: f"if(counts[{i}] = 1, cells[{i}], NULL)"
        for i, name in enumerate(variables)
    }
    wide = by_timestamp.filter("array_contains(counts, 1)").select(
        "id", "time", *to_aliased_columns(**columns)
    )
    duplicate_keys = (
        by_timestamp.filter("array_max(counts) > 1")
        .select(
            "id",
            "time",
            explode(map_from_arrays(variable_names, "counts")).alias("variable", "n"),
        )
        .filter("n > 1")
    )
    rejected = LookupTable(duplicate_keys, CELL_KEYS, load="n").join(
        readings, "left_semi"
    )
    return PivotResult(wide, rejected.select(observations.columns))


def build_daily_usage_matrix(
    observations: DataFrame, categories: Sequence[str] = APP_CATEGORIES
) -> DataFrame:
    """Return total usage per app category and mean mood for each date that has a mood row.

    Nulls are filled with 0, including the mean mood on dates where every mood value is null.
    """
    variable = col("variable")
    value = col("value")
    app_variables = {category: f"{APP_FAMILY}.{category}" for category in categories}
    aggs = {
        name: F.sum(when(variable == app, value)) for name, app in app_variables.items()
    }
    aggs["mood_avg"] = avg(when(variable == MOOD, value))
    return (
        filter_complete_rows(
            filter_by_variables(observations, MOOD, *app_variables.values()), ["time"]
        )
        .groupBy(*to_aliased_columns(obs_date="date(time)"))
        .agg(
            bool_or(variable == MOOD).alias("_rated"),
            *(coalesce(agg, lit(0.0)).alias(name) for name, agg in aggs.items()),
        )
        .filter("_rated")
        .drop("_rated")
    )


def align_to_target_dates(daily: DataFrame, target: str = MOOD) -> DataFrame:
    """Reindex each variable of a ``daily_rollup`` to the dates on which the target has a row.

    Each row holds the variable's ``total`` and the ``target_mean`` for that ``obs_date``, with
    nulls filled with 0. A variable is included even if all of its rows have a null date.
    """
    daily = materialize(daily)
    target_dates = filter_by_variables(daily, target).filter("obs_date IS NOT NULL")
    target_dates = target_dates.select(
        "obs_date", *to_aliased_columns(target_mean="coalesce(mean, 0)")
    )
    grid = cross_join_by_key(
        daily.select("variable").distinct(), target_dates, ["obs_date"]
    )
    totals = daily.select("obs_date", "variable", "total")
    return grid.join(totals, ["obs_date", "variable"], "left").fillna(0, "total")
