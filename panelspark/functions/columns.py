"""Column name helpers. Variable names may contain dots, which Spark parses as field access."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Return ``name`` as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Convert a literal column name to a ``Column``, or return a ``Column`` unchanged."""
    return expr(quoted(column)) if isinstance(column, str) else column


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, each aliased to its keyword name."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Rename columns such as ``appCat.game`` to ``appCat_game`` so they need no quoting."""
    return df.toDF(*(name.replace(".", "_") for name in df.columns))
