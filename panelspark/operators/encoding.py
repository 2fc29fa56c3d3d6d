"""Numeric encoding of raw readings: participant codes, calendar columns and one-hot indicators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, concat, concat_ws, count, lit, lower, when

from panelspark.functions.calendar import datetime_fields, cyclical_time_fields
from panelspark.functions.columns import as_column, to_aliased_columns, quoted
from panelspark.operators.ordering import with_global_row_number
from panelspark.operators.skew import LookupTable


def build_participant_codes(observations: DataFrame) -> DataFrame:
    """Assign each id a dense ``code`` in order of appearance, with ``first_seq`` and ``row_count``.

    Appending rows does not change existing codes.
    """
    return build_codes_from_counts(
        observations.select("id", *to_aliased_columns(first_seq="seq", row_count="1L"))
    )


def build_codes_from_counts(partial_counts: DataFrame) -> DataFrame:
    """Like :func:`build_participant_codes`, from partial ``first_seq`` and ``row_count`` values."""
    participants_df = (
        partial_counts.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            *to_aliased_columns(first_seq="min(first_seq)", row_count="sum(row_count)")
        )
    )
    return with_global_row_number(participants_df, ["first_seq"], "code")


def build_code_lookup(observations: DataFrame) -> LookupTable:
    """Build the participant code lookup table for :func:`encode_participant_ids`."""
    return LookupTable(build_participant_codes(observations), ["id"], load="row_count")


def encode_participant_ids(readings: DataFrame, code_lookup: LookupTable) -> DataFrame:
    """Replace each raw ``id`` with its participant code."""
    select_exprs = (
        "code AS id" if name == "id" else quoted(name) for name in readings.columns
    )
    return code_lookup.join(readings, "inner").selectExpr(*select_exprs)


def with_calendar_columns(
    readings: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Project to the cleaned-stage schema, replacing ``time`` with ``datetime`` and calendar fields.

    Other columns are dropped unless listed in ``extra_columns``.
    """
    fields = {
        **datetime_fields("time"),
        "datetime": col("time"),
        **cyclical_time_fields("time"),
    }
    calendar_columns = (field.alias(name) for name, field in fields.items())
    return readings.select(
        "seq", "variable", "value", "id", *calendar_columns, *extra_columns
    )


def indicator_column_name(level: str, column: str = "variable") -> str:
    """Return the name of the indicator column that :func:`one_hot_encode` creates for ``level``."""
    return f"{column}_{level}"


def one_hot_encode(
    df: DataFrame, levels: Sequence[str], column: str = "variable"
) -> DataFrame:
    """Replace ``column`` with one non-null indicator per level. Unlisted values are all false."""
    source_column = as_column(column)
    indicators = [
        source_column.eqNullSafe(level).alias(indicator_column_name(level, column))
        for level in levels
    ]
    return df.select("*", *indicators).drop(column)


def build_variable_indicators(
    variables: DataFrame, reserved: Sequence[str] = ()
) -> DataFrame:
    """Assign each distinct ``variable`` a ``flag_place`` in code point order and a ``flag_name``.

    Column names are case-insensitive, so a variable that differs from another only by case, or that
    contains ``#``, is suffixed with ``#`` and its position unless it is ``reserved``.
    """
    variable = col("variable")
    position = col("flag_place").cast("int")
    case_variant_count = count("*").over(Window.partitionBy(lower(variable)))
    needs_suffix = ((case_variant_count > 1) | variable.contains("#")) & ~variable.isin(
        list(reserved)
    )
    base_name = concat(lit(indicator_column_name("")), variable)
    flag_name = concat_ws("#", base_name, when(needs_suffix, position)).alias(
        "flag_name"
    )
    numbered_df = with_global_row_number(
        variables.select(variable), ["variable"], "flag_place"
    )
    return numbered_df.select(variable, position, flag_name)


def filter_by_indicator(
    df: DataFrame, level: str, column: str = "variable"
) -> DataFrame:
    """Return the rows whose indicator for ``level`` is true or 1."""
    return df.filter(as_column(indicator_column_name(level, column)).cast("boolean"))
