"""String formatting expressions for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    regexp_replace,
    replace,
    rpad,
    signum,
    when,
)

from panelspark.functions.columns import ColumnOrName, as_column
from panelspark.functions.values import TOLERANCE
from panelspark.study import APP_FAMILY

NOT_APPLICABLE = "-"


def format_decimal(number: ColumnOrName, decimals: int) -> Column:
    """Format a number as fixed-point text, rounding half away from zero, with no negative zero."""
    number = as_column(number)
    text = format_string(f"%.{decimals}f", number + signum(number) * TOLERANCE)
    return when(number.isNotNull(), regexp_replace(text, r"^-(?=[0.]+$)", ""))


def format_or_dash(value: ColumnOrName) -> Column:
    """Cast a value to string, replacing null with a dash to mean not applicable."""
    return coalesce(as_column(value).cast("string"), lit(NOT_APPLICABLE))


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format as ``YYYY-MM-DD HH:MM:SS``, appending six-digit microseconds if they are nonzero."""
    text = as_column(timestamp).cast("string")
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)


def strip_app_category_prefix(
    variable: ColumnOrName, prefix: str = APP_FAMILY
) -> Column:
    """Remove every occurrence of ``appCat.`` from a variable name."""
    return replace(as_column(variable), lit(f"{prefix}."), lit(""))
