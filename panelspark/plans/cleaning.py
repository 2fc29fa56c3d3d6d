"""Cleaning job: encode participant ids, add calendar columns, impute nulls and repair outliers.

Imputation and outlier repair use only the five narrow base columns of a reading. Participant codes,
calendar columns and flags are all derived from those, so they are added after the shuffles.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from panelspark.functions.columns import to_aliased_columns
from panelspark.operators.census import ReadingStats, collect_reading_stats
from panelspark.operators.correlation import compute_column_correlations
from panelspark.operators.encoding import (
    build_code_lookup,
    build_codes_from_counts,
    with_calendar_columns,
    encode_participant_ids,
    one_hot_encode,
)
from panelspark.operators.imputation import impute_from_neighbours
from panelspark.operators.ordering import range_sort
from panelspark.operators.outliers import repair_outliers
from panelspark.operators.profiling import compute_column_completeness
from panelspark.operators.selection import (
    filter_incomplete_rows,
    filter_by_variables,
    filter_valid_readings,
)
from panelspark.operators.skew import LookupTable
from panelspark.plans.publishing import publish_reports
from panelspark.session import run_concurrently
from panelspark.sources.stages import CALENDAR_STAGE, INDICATOR_STAGE, Stage, quarantine
from panelspark.study import CELL_KEYS, SERIES_KEYS, STUDY_VARIABLES
from panelspark.workspace import materialize, materialize_and_measure


def impute_missing_values(readings_df: DataFrame) -> DataFrame:
    """Impute missing values, keeping only the input columns."""
    return impute_from_neighbours(readings_df).select(readings_df.columns)


def impute_and_repair(
    readings_df: DataFrame, stats: ReadingStats | None = None
) -> DataFrame:
    """Impute missing values and repair outliers, keeping the audit columns that both steps add.

    The input is scanned three times: for its statistics, for the imputation neighbours, and for
    the outlier repair.
    """
    stats = stats or collect_reading_stats(readings_df)
    imputed_df = impute_from_neighbours(readings_df, census=stats).drop("donors")
    return repair_outliers(imputed_df, stats, added=imputed_df.filter("was_missing"))


def clean_variables(observations: DataFrame, *variables: str) -> DataFrame:
    """Return the encoded, imputed and repaired readings of the given variables.

    Variables are cleaned independently, so the result matches their rows in the full job at a
    fraction of the cost. The full table is scanned only twice: once for these rows and once for
    the participant codes.
    """
    readings_df = filter_by_variables(filter_valid_readings(observations), *variables)
    code_lookup, cleaned_df = run_concurrently(
        observations.sparkSession,
        lambda: build_code_lookup(observations),
        lambda: impute_and_repair(materialize(readings_df)).select(readings_df.columns),
    )
    return encode_participant_ids(cleaned_df, code_lookup)


class CleaningResult(NamedTuple):
    """The encoded and cleaned ``readings``, with participant codes and raw input statistics."""

    readings: DataFrame
    codes: LookupTable
    variables: DataFrame
    missing_by_participant: DataFrame
    rows: int


def clean_all(observations: DataFrame, folder: str) -> CleaningResult:
    """Clean all readings. Rows missing an id, time or variable go to ``quarantine/readings``."""
    spark = observations.sparkSession
    readings_df = filter_valid_readings(observations)
    stats, invalid_df = run_concurrently(
        spark,
        lambda: collect_reading_stats(readings_df),
        lambda: materialize(filter_incomplete_rows(observations, CELL_KEYS)),
    )
    # Rows without a time or variable still count towards participant codes and missing-value totals.
    count_cols = to_aliased_columns(
        row_count="1L", n="bigint(value IS NOT NULL)", first_seq="seq"
    )
    counts_df = stats.series.unionByName(invalid_df.select(*SERIES_KEYS, *count_cols))
    code_lookup, cleaned_df, _ = run_concurrently(
        spark,
        lambda: LookupTable(
            build_codes_from_counts(counts_df), ["id"], load="row_count"
        ),
        lambda: impute_and_repair(readings_df, stats),
        lambda: quarantine(invalid_df, folder, "readings"),
    )
    missing_counts_df = counts_df.groupBy("id").agg(
        *to_aliased_columns(missing="sum(row_count - n)")
    )
    missing_counts_df = missing_counts_df.filter("id IS NOT NULL AND missing > 0")
    return CleaningResult(
        encode_participant_ids(cleaned_df, code_lookup),
        code_lookup,
        stats.variables,
        missing_counts_df,
        stats.rows,
    )


def build_indicator_table(cleaned_df: DataFrame) -> DataFrame:
    """Add calendar columns and a one-hot flag per study variable to encoded readings."""
    return one_hot_encode(with_calendar_columns(cleaned_df), STUDY_VARIABLES)


def sort_for_stage(materialized_df: DataFrame, expected_rows: int = 0) -> DataFrame:
    """Sort readings by id, variable and seq. The input is scanned twice, so materialize it first."""
    return range_sort(materialized_df, ["id", "variable", "seq"], expected_rows)


def write_indicator_stage(
    cleaned_df: DataFrame, folder: str, stage: Stage = INDICATOR_STAGE
) -> None:
    """Apply :func:`build_indicator_table` to encoded readings and write the result as a stage."""
    materialized_df, metrics = materialize_and_measure(cleaned_df)
    stage.write(
        build_indicator_table(sort_for_stage(materialized_df, metrics.rows)),
        folder,
        metrics.rows,
    )


def compute_calendar_correlations(encoded_df: DataFrame) -> DataFrame:
    """Compute correlations between the value, participant code and calendar columns."""
    return compute_column_correlations(with_calendar_columns(encoded_df).drop("seq"))


def run_cleaning(observations: DataFrame, folder: str) -> DataFrame:
    """Clean all readings, write stages and reports to ``folder``, and return the indicator table.

    ``calendar`` holds the encoded readings before imputation, and ``indicators`` holds the cleaned
    readings. Rows missing an id, time or variable go to ``quarantine/readings``.
    """
    spark = observations.sparkSession
    cleaning_result = clean_all(observations, folder)
    calendar_df = with_calendar_columns(
        encode_participant_ids(
            filter_valid_readings(observations), cleaning_result.codes
        )
    )
    materialized_df, _ = run_concurrently(
        spark,
        lambda: materialize(cleaning_result.readings.drop("is_discrete", "repaired")),
        lambda: CALENDAR_STAGE.write(calendar_df, folder, cleaning_result.rows),
    )
    imputed_df = materialized_df.withColumn("value", col("original"))
    raw_df = materialized_df.withColumn(
        "value", expr("if(was_missing, NULL, original)")
    )
    indicators_df = build_indicator_table(
        sort_for_stage(materialized_df, cleaning_result.rows)
    )
    run_concurrently(
        spark,
        lambda: INDICATOR_STAGE.write(indicators_df, folder, cleaning_result.rows),
        lambda: publish_reports(
            spark,
            folder,
            participant_codes=lambda: cleaning_result.codes.table,
            missing_by_column=lambda: compute_column_completeness(
                with_calendar_columns(raw_df)
            ),
            missing_by_participant=lambda: cleaning_result.missing_by_participant,
            column_correlations=lambda: compute_calendar_correlations(imputed_df),
        ),
    )
    return build_indicator_table(materialized_df)
