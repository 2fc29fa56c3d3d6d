"""Row filters and column selection. Filters use simple predicates to allow predicate pushdown."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, when
from pyspark.sql.types import BooleanType, NumericType

from panelspark.functions.columns import as_column, quoted
from panelspark.study import APP_FAMILY, CELL_KEYS


def filter_by_variables(observations: DataFrame, *names: str) -> DataFrame:
    """Return rows whose variable exactly matches one of ``names``."""
    return observations.filter(col("variable").isin(list(names)))


def filter_by_family(
    observations: DataFrame, family: str = APP_FAMILY, also: Sequence[str] = ()
) -> DataFrame:
    """Return rows whose variable contains ``family`` (case-sensitive) or is listed in ``also``."""
    variable = col("variable")
    return observations.filter(variable.contains(family) | variable.isin(list(also)))


def filter_complete_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return rows with no nulls in ``columns`` (default: all). Column names may contain dots."""
    not_null_predicates = (
        f"{quoted(name)} IS NOT NULL" for name in columns or df.columns
    )
    return df.filter(" AND ".join(not_null_predicates))


def filter_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows dropped by :func:`filter_complete_rows`, with a ``reason`` such as ``no time``."""
    reasons = [when(as_column(name).isNull(), f"no {name}") for name in columns]
    return df.filter(
        " OR ".join(f"{quoted(name)} IS NULL" for name in columns)
    ).withColumn("reason", concat_ws(", ", *reasons))


def filter_valid_readings(observations: DataFrame) -> DataFrame:
    """Return rows with the non-null id, time and variable needed to position them in a series."""
    return filter_complete_rows(observations, CELL_KEYS)


def filter_observed_values(observations: DataFrame) -> DataFrame:
    """Return rows with a non-null variable and value."""
    return filter_complete_rows(observations, ["variable", "value"])


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric and Boolean columns."""
    numeric_types = (NumericType, BooleanType)
    return [
        field.name for field in df.schema if isinstance(field.dataType, numeric_types)
    ]


def select_weighted_values(
    df: DataFrame, keys: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Select ``keys``, ``value`` and ``_weight`` from rows with a non-null value.

    ``weight_col`` names a column of frequency counts for pre-aggregated input. ``seq`` is kept
    when present, so a salted join can use it to distribute many equal values across partitions.
    """
    seq_cols = ["seq"] if "seq" in df.columns else []
    weight_expr = expr(quoted(weight_col) if weight_col else "1L").alias("_weight")
    return df.filter("value IS NOT NULL").select(*keys, "value", weight_expr, *seq_cols)
