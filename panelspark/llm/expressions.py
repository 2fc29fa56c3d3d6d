"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def row_key() -> Column:
    """Build a ``key`` struct that identifies documents even when ids are null or duplicated.

    Keys sort by id, nulls last. Rows with the same id and text have the same key.
    """
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ).alias("key")


def pack_input_row(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and nest the input in a ``row`` struct to avoid column name collisions."""
    return docs.select(struct("*").alias("row"), *columns)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return transform(array(value), lambda x: func(x))[0]
