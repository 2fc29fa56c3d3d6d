"""The study's Parquet tables, each stored as ``<data_dir>/<name>.parquet``.

Operators expect readings to follow :data:`OBSERVATIONS_SCHEMA`: ``seq`` is a unique row number that
represents file order and is the final tiebreaker, and missing values are null, never NaN.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from panelspark.functions.columns import as_column, quoted
from panelspark.functions.values import finite_or_null
from panelspark.sources.files import claim_output_folder

OBSERVATION_TYPES = {
    "seq": "bigint",
    "id": "string",
    "time": "timestamp_ntz",
    "variable": "string",
    "value": "double",
}


def to_ddl_schema(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )


OBSERVATIONS_SCHEMA = to_ddl_schema(OBSERVATION_TYPES)
UPLOADS_SCHEMA = f"upload_id bigint, received_at timestamp_ntz, {OBSERVATIONS_SCHEMA}"

SCHEMAS = {
    "observations": OBSERVATIONS_SCHEMA,
    "observation_uploads": UPLOADS_SCHEMA,
    "export_lines": "line_id bigint, file_name string, line string",
    "holdout_scores": "score_id bigint, run_name string, next_rating double, scores array<double>",
    "variable_catalog": "variable string, unit string, scale_low double, scale_high double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`SCHEMAS` without any cleaning."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_parquet(table: DataFrame, folder: str, **options: int | str) -> None:
    """Write ``table`` to ``folder`` as Parquet, overwriting the output of a previous run."""
    table.write.options(**options).parquet(
        claim_output_folder(table.sparkSession, folder), mode="overwrite"
    )


def nullify_non_finite_values(readings_df: DataFrame) -> DataFrame:
    """Replace NaN and infinity in the ``value`` column with null."""
    return readings_df.withColumn("value", finite_or_null("value"))


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observations table, replacing non-finite values with null."""
    return nullify_non_finite_values(read_table(spark, data_dir, "observations"))


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the upload feed of late-arriving readings and corrections."""
    return nullify_non_finite_values(read_table(spark, data_dir, "observation_uploads"))


def conform_to_schema(
    table: DataFrame, column_types: Mapping[str, str], **source_columns: str
) -> DataFrame:
    """Select, order and cast columns. ``source_columns`` maps target names to source names."""
    return table.select(
        *(
            as_column(source_columns.get(name, name)).cast(data_type).alias(name)
            for name, data_type in column_types.items()
        )
    )


def as_observations(table: DataFrame, **source_columns: str) -> DataFrame:
    """Conform a long-format table to the observations schema, mapping columns as in ``id="device"``."""
    return nullify_non_finite_values(
        conform_to_schema(table, OBSERVATION_TYPES, **source_columns)
    )
