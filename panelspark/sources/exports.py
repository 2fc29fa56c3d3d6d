"""Parser for raw CSV exports: one reading per line, prefixed with an unnamed row number column.

Spark's CSV reader tolerates stray quotes and many timestamp and number formats. Exports are
instead validated against a strict grammar using built-in string functions, so that every line is
accepted, skipped or rejected with an explicit reason.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    concat,
    explode,
    format_string,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

from panelspark.functions.values import finite_or_null
from panelspark.operators.ordering import with_global_row_number
from panelspark.sources.csv_files import MISSING_MARKERS
from panelspark.sources.files import claim_output_folder
from panelspark.sources.tables import OBSERVATION_TYPES
from panelspark.workspace import materialize

HEADER = ("", "id", "time", "variable", "value")

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_TEXT_PATTERN = r'[^",]*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_TEXT_PATTERN}"|{_UNQUOTED_TEXT_PATTERN})'
_RECORD_PATTERN = rf"\A{','.join([_FIELD_PATTERN] * len(HEADER))}\z"
# Matches a field and its trailing comma in a well-formed record, capturing the field's text.
_TEXT_AND_COMMA_PATTERN = (
    f'"?+((?<="){_QUOTED_TEXT_PATTERN}|{_UNQUOTED_TEXT_PATTERN})"?+,'
)

# The required format of each typed field, in validation order.
_FORMAT_PATTERNS = {
    "seq": r"\A\d{1,18}\z",
    "time": r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?\z",
    "value": r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z",
}


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the ``line`` column, skipping empty lines and headers.

    Adds the five typed fields and ``reason``, which is null for an accepted line and otherwise names
    the first failed check: ``fields``, ``seq``, ``time`` or ``value``. Whitespace is not trimmed.
    """
    line = col("line")
    fields = regexp_extract_all(concat(line, lit(",")), lit(_TEXT_AND_COMMA_PATTERN))
    well_formed_fields = when(line.rlike(_RECORD_PATTERN), fields)
    # The explode blocks predicate pushdown, so downstream filters do not split the line again.
    records_df = lines_df.filter(line != "").withColumn(
        "_fields", explode(array(well_formed_fields))
    )

    typed_columns = {}
    reason = when(isnull("_fields"), "fields")
    for index, (name, data_type) in enumerate(OBSERVATION_TYPES.items()):
        text = get("_fields", index)
        is_present = ~text.isin(*MISSING_MARKERS)
        if name not in _FORMAT_PATTERNS:
            typed_columns[name] = when(is_present, replace(text, lit('""'), lit('"')))
            continue
        parsed = when(text.rlike(_FORMAT_PATTERNS[name]), text.try_cast(data_type))
        typed_columns[name] = (
            finite_or_null(parsed) if data_type == "double" else parsed
        )
        reason = reason.when(
            isnull(name) if name == "seq" else isnull(name) & is_present, name
        )
    return (
        records_df.filter(~col("_fields").eqNullSafe(lit(list(HEADER))))
        .withColumns(typed_columns)
        .withColumn("reason", reason)
        .drop("_fields")
    )


def select_accepted_readings(parsed_df: DataFrame, seq: str = "seq") -> DataFrame:
    """Return the readings from accepted lines, using the column named by ``seq`` as the row number."""
    accepted_df = parsed_df.filter("reason IS NULL").withColumn("seq", col(seq))
    return accepted_df.select(*OBSERVATION_TYPES)


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines unchanged, with their source metadata and rejection ``reason``."""
    source_columns = [
        name
        for name in parsed_df.columns
        if name not in (*OBSERVATION_TYPES, "reason", "line")
    ]
    return parsed_df.filter("reason IS NOT NULL").select(
        *source_columns, "reason", "line"
    )


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at ``path`` as raw text, with columns ``file_name`` and ``line``."""
    return (
        spark.read.schema("line string")
        .text(path)
        .select("_metadata.file_name", "line")
    )


def read_observations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read observations from the CSV exports at ``path``, failing on any malformed line.

    The ingest job quarantines such lines instead.
    """
    parsed_df = parse_lines(read_export_files(spark, path))
    error_message = format_string("bad %s in %s: %s", "reason", "file_name", "line")
    validated_df = parsed_df.filter(
        assert_true(isnull("reason"), error_message).isNull()
    )
    return validated_df.select(*OBSERVATION_TYPES)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_export_files`, but add a ``line_id`` that is sequential across all files."""
    sort_keys = ["file_path", "file_block_start", "_in_block"]
    lines_df = spark.read.schema("line string").text(path).select("_metadata.*", "line")
    indexed_df = lines_df.withColumn("_in_block", monotonically_increasing_id())
    checkpointed_df = materialize(indexed_df.select(*sort_keys, "file_name", "line"))
    return with_global_row_number(checkpointed_df, sort_keys, "line_id").select(
        "line_id", "file_name", "line"
    )


def unpack_export_files(lines_df: DataFrame, folder: str) -> DataFrame:
    """Write archived lines as text files partitioned by ``file_name``, then read them back.

    A large file is written as several part files, which is safe because records never span lines.
    """
    spark = lines_df.sparkSession
    if lines_df.isEmpty():
        return lines_df.select("line", "file_name")
    # The reader strips a leading BOM (U+FEFF) from a part file, so put an empty line before such lines.
    bom_safe_line = regexp_replace("line", r"\A(?=\uFEFF)", "\n").alias("line")
    text_df = lines_df.sortWithinPartitions("file_name", "line_id").select(
        bom_safe_line, "file_name"
    )
    text_df.write.partitionBy("file_name").mode("overwrite").text(
        claim_output_folder(spark, folder), lineSep="\n"
    )
    return spark.read.schema(text_df.schema).text(folder, lineSep="\n")
