"""Data quality checks on raw readings and on the impact of cleaning. All audits are read-only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from panelspark.functions.columns import to_aliased_columns
from panelspark.functions.values import sample_std
from panelspark.operators.selection import (
    filter_observed_values,
    filter_by_variables,
    filter_valid_readings,
)
from panelspark.operators.skew import LookupTable, join_lookup
from panelspark.study import CELL_KEYS
from panelspark.workspace import materialize


def find_missing_variables(
    observations: DataFrame, expected: Sequence[str]
) -> list[str]:
    """Return the ``expected`` variables that have no rows in ``observations``."""
    variables_df = (
        filter_by_variables(observations, *expected).select("variable").distinct()
    )
    present = {name for (name,) in variables_df.collect()}
    return [name for name in expected if name not in present]


def compute_variable_coverage(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Label each variable ``present``, ``absent`` (no readings) or ``unlisted`` (not catalogued)."""
    counts_df = observations.filter("variable IS NOT NULL").groupBy("variable").count()
    status_sql = (
        "if(listed IS NULL, 'unlisted', if(count IS NULL, 'absent', 'present'))"
    )
    return (
        catalog.select("variable", *to_aliased_columns(listed="true"))
        .join(counts_df, "variable", "full")
        .select(
            "variable",
            *to_aliased_columns(status=status_sql, row_count="coalesce(count, 0)"),
        )
    )


def find_duplicate_keys(observations: DataFrame) -> DataFrame:
    """Return the cell keys with multiple rows. ``distinct_values`` above 1 indicates a conflict.

    Nulls count as one distinct value. The min and max usually determine the distinct count, so only
    the rare conflicting keys with three or more non-null values need a second shuffle.
    """
    readings = filter_valid_readings(observations)
    min_max_aggs = {"min_value": "min(value)", "max_value": "max(value)"}
    duplicates_df = materialize(
        readings.groupBy(*CELL_KEYS)
        .agg(
            *to_aliased_columns(
                row_count="count(*)",
                first_seq="min(seq)",
                n="count(value)",
                **min_max_aggs,
            )
        )
        .filter("row_count > 1")
    )
    conflict_lookup = LookupTable(
        duplicates_df.filter("n > 2 AND min_value < max_value"),
        CELL_KEYS,
        load="row_count",
    )
    distinct_counts_df = (
        conflict_lookup.join(readings, "left_semi")
        .groupBy(*CELL_KEYS)
        .agg(*to_aliased_columns(recount="count(DISTINCT value)"))
    )
    non_null_distinct_sql = "coalesce(recount, 1 + int(min_value < max_value), 0)"
    distinct_values = to_aliased_columns(
        distinct_values=f"{non_null_distinct_sql} + int(n < row_count)"
    )
    return duplicates_df.join(distinct_counts_df, list(CELL_KEYS), "left").select(
        *CELL_KEYS, "row_count", "first_seq", *distinct_values, *min_max_aggs
    )


def find_range_violations(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count out-of-range values and affected participants for each variable in the catalog."""
    bounds_df = catalog.select(
        "variable",
        *to_aliased_columns(
            low="nanvl(scale_low, NULL)", high="nanvl(scale_high, NULL)"
        ),
    )
    violations_df = (
        join_lookup(
            filter_observed_values(observations), bounds_df, ["variable"], "inner"
        )
        .groupBy("variable")
        .agg(
            *to_aliased_columns(
                n="count(*)",
                min_value="min(value)",
                max_value="max(value)",
                below="count_if(value < low)",
                above="count_if(value > high)",
                participants_affected="count(DISTINCT if(value < low OR value > high, id, NULL))",
            )
        )
    )
    count_columns = ["n", "below", "above", "participants_affected"]
    return (
        catalog.select("variable")
        .join(violations_df, "variable", "left")
        .fillna(0, count_columns)
    )


def summarise_cleaning_impact(cleaned: DataFrame) -> DataFrame:
    """Count imputed and repaired values per variable, with statistics before and after cleaning.

    ``cleaned`` is the output of ``repair_outliers``, with the raw value kept as ``stored``.
    """
    agg_funcs = {"mean": avg, "std": sample_std, "min": F.min, "max": F.max}
    return cleaned.groupBy("variable", "is_discrete").agg(
        *to_aliased_columns(
            row_count="count(*)",
            filled="count(value) - count(stored)",
            unfilled="count(*) - count(value)",
            repaired="count_if(repaired)",
        ),
        *(
            agg_func(column).alias(f"{name}_{suffix}")
            for name, agg_func in agg_funcs.items()
            for suffix, column in (("before", "stored"), ("after", "value"))
        ),
    )
