"""Lossless CSV readers and writers that preserve digits, microseconds, whitespace and quotes."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json, when
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from panelspark import settings
from panelspark.functions.columns import as_column
from panelspark.functions.values import finite_or_null
from panelspark.sources.files import claim_output_folder

# Strings that represent a missing value in exports.
MISSING_MARKERS = ("", "NA", "NaN")

_DIALECT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An unquoted empty field is always read as null. So is a quoted one, unless nullValue is overridden.
_SENTINEL_TEXT = "\uffff\x00"

# Multiline CSV files are not splittable, so cap the number of rows per file.
_ROWS_PER_FILE = 2_000_000

# Flag and calendar columns are so repetitive that the fastest level gives most of the compression.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(
    table: DataFrame, folder: str, header: bool = True, expected: int = 0
) -> None:
    """Write ``table`` to ``folder`` as CSV, overwriting the output of a previous run.

    For a sorted table, part file names follow the sort order. Arrays are serialized as JSON. If
    the ``expected`` row count is large, the files are gzipped; readers decompress them automatically.
    """
    array_columns = [
        field.name for field in table.schema if isinstance(field.dataType, ArrayType)
    ]
    if array_columns:
        table = table.withColumns(
            {name: to_json(as_column(name)) for name in array_columns}
        )
    table.write.options(
        **_DIALECT_OPTIONS,
        **(
            _GZIP_OPTIONS
            if expected > settings.plain_csv_rows(table.sparkSession)
            else {}
        ),
        header=header,
        lineSep="\n",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=_ROWS_PER_FILE,
    ).csv(claim_output_folder(table.sparkSession, folder), mode="overwrite")


def write_key_values(metrics_df: DataFrame, folder: str) -> None:
    """Write a fixed list of metrics to a single file of ``metric,value`` lines sorted by ``place``."""
    sorted_df = (
        metrics_df.repartition(1)
        .sortWithinPartitions("place")
        .select("metric", "value")
    )
    write_csv(sorted_df, folder, header=False)


def _reader(spark: SparkSession, multiline: bool):
    reader = spark.read.options(**_DIALECT_OPTIONS, header=True, mode="FAILFAST")
    return reader.options(multiLine=True, lineSep="\n") if multiline else reader


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, multiline: bool = False
) -> DataFrame:
    """Read CSV files with an explicit schema, failing on any header or value that does not match.

    Set ``multiline`` if quoted fields may contain line breaks.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = (
        _reader(spark, multiline).schema(schema).option("nullValue", _SENTINEL_TEXT)
    )
    return reader.csv(path, enforceSchema=False, maxColumns=2 * len(schema))


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    string_columns: Collection[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files, inferring the schema from all rows.

    Timestamps are read as ``timestamp_ntz`` and missing-value markers become null.
    ``string_columns`` stay strings even if they look numeric, so an id like ``007`` keeps its
    leading zeros.
    """
    reader = _reader(spark, multiline).option("nullValue", "NA")
    schema = StructType()
    for field in reader.csv(path, inferSchema=True).schema:
        if field.name in string_columns:
            schema.add(field.name, StringType())
        elif isinstance(field.dataType, TimestampType):
            schema.add(field.name, TimestampNTZType())
        else:
            schema.add(field)

    cleaned_columns = {}
    for field in schema:
        column = as_column(field.name)
        if isinstance(field.dataType, StringType):
            cleaned_columns[field.name] = when(~column.isin(*MISSING_MARKERS), column)
        elif isinstance(field.dataType, DoubleType):
            cleaned_columns[field.name] = finite_or_null(column)
    return reader.schema(schema).csv(path).withColumns(cleaned_columns)
