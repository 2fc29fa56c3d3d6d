"""Build the indicator table with a flag for every observed variable, including new sensors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col
from pyspark.sql.types import BooleanType, StructType

from panelspark.operators.encoding import (
    build_variable_indicators,
    with_calendar_columns,
)
from panelspark.operators.skew import LookupTable
from panelspark.plans.cleaning import clean_all, sort_for_stage
from panelspark.sources.csv_files import read_csv, write_csv
from panelspark.sources.stages import CLEANED_TYPES, Stage
from panelspark.sources.tables import to_ddl_schema
from panelspark.study import STUDY_VARIABLES
from panelspark.workspace import materialize

LEVEL_STAGE = Stage(
    "levels", {"variable": "string", "flag_place": "int", "flag_name": "string"}
)

_TABLE_NAME = "all_indicators"
_FIXED_TYPES = {"seq": "bigint", **CLEANED_TYPES}


def _collect_flag_names(levels_df: DataFrame) -> list[str]:
    """Collect the flag names in order. They are needed on the driver to define the table's columns."""
    return [
        name
        for _, name in sorted(levels_df.select("flag_place", "flag_name").collect())
    ]


def run_all_indicators(observations: DataFrame, folder: str) -> DataFrame:
    """Clean all readings and write them to ``all_indicators`` with one flag column per variable.

    The ``levels`` stage lists each variable's flag position and name. The returned DataFrame has
    each row's ``flag_place`` and ``flag_name``, and all of its ``flags`` as a single array.
    """
    cleaning_result = clean_all(observations, folder)
    levels_lookup = LookupTable(
        build_variable_indicators(cleaning_result.variables, STUDY_VARIABLES),
        ["variable"],
    )
    materialized_df = materialize(
        levels_lookup.join(
            cleaning_result.readings.select(observations.columns), "inner"
        )
    )
    flag_cols = [
        (col("flag_place") == position).alias(name)
        for position, name in enumerate(
            _collect_flag_names(levels_lookup.table), start=1
        )
    ]
    level_cols = ["flag_place", "flag_name"]
    sorted_df = sort_for_stage(materialized_df, cleaning_result.rows)
    output_df = with_calendar_columns(sorted_df, level_cols).select(
        *_FIXED_TYPES, *flag_cols
    )
    write_csv(output_df, f"{folder}/{_TABLE_NAME}", expected=cleaning_result.rows)
    LEVEL_STAGE.write(levels_lookup.table.orderBy("flag_place"), folder)
    flags_array = array(*flag_cols).cast("array<boolean>").alias("flags")
    return with_calendar_columns(materialized_df, level_cols).select(
        *_FIXED_TYPES, *level_cols, flags_array
    )


def read_all_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`run_all_indicators`, taking its flag columns from ``levels``."""
    schema = StructType.fromDDL(to_ddl_schema(_FIXED_TYPES))
    for name in _collect_flag_names(LEVEL_STAGE.read(spark, folder)):
        schema.add(name, BooleanType())
    return read_csv(spark, f"{folder}/{_TABLE_NAME}", schema, multiline=True)
