"""Resumable end-to-end pipeline from raw CSV exports to labelled features."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from panelspark.operators.encoding import (
    build_code_lookup,
    with_calendar_columns,
    encode_participant_ids,
)
from panelspark.operators.features import with_mood_class
from panelspark.operators.selection import filter_incomplete_rows, filter_valid_readings
from panelspark.plans.cleaning import impute_and_repair, write_indicator_stage
from panelspark.plans.features import features_from_stage
from panelspark.plans.ingest import parse_and_materialize
from panelspark.sources.exports import select_accepted_readings, select_rejected_lines
from panelspark.sources.stages import (
    CALENDAR_STAGE,
    FEATURE_STAGE,
    INDICATOR_STAGE,
    LABELLED_STAGE,
    compute_fingerprint,
    quarantine,
    quarantine_path,
    write_once,
)
from panelspark.sources.tables import (
    as_observations,
    read_table,
    table_path,
    write_parquet,
)
from panelspark.study import CELL_KEYS
from panelspark.workspace import materialize


def run_export_chain(lines: DataFrame, folder: str) -> DataFrame:
    """Run every stage not yet completed in ``folder``, and return the labelled table.

    ``lines`` has the columns ``line_id``, ``file_name`` and ``line``. Row numbers may repeat across
    exports, so ``line_id`` is used as ``seq``. Each stage reads the previous stage's output, and is
    skipped on restart only if it completed with the same input fingerprint.
    """
    spark = lines.sparkSession
    observations_path = table_path(folder, "observations")
    get_parsed_lines = cache(lambda: parse_and_materialize(lines))

    def quarantine_rejected_lines() -> None:
        quarantine(select_rejected_lines(get_parsed_lines()), folder, "lines")

    def write_observations() -> None:
        write_parquet(
            select_accepted_readings(get_parsed_lines(), seq="line_id"),
            observations_path,
        )

    def quarantine_incomplete_readings() -> None:
        observations = read_table(spark, folder, "observations")
        quarantine(filter_incomplete_rows(observations, CELL_KEYS), folder, "readings")

    def write_calendar() -> None:
        observations = read_table(spark, folder, "observations")
        encoded_df = encode_participant_ids(
            filter_valid_readings(observations), build_code_lookup(observations)
        )
        CALENDAR_STAGE.write(with_calendar_columns(encoded_df), folder)

    def write_indicators() -> None:
        encoded_df = materialize(
            as_observations(CALENDAR_STAGE.read(spark, folder), time="datetime")
        )
        write_indicator_stage(
            impute_and_repair(encoded_df).select(encoded_df.columns), folder
        )

    def write_features() -> None:
        FEATURE_STAGE.write(features_from_stage(spark, folder), folder)

    def write_labelled() -> None:
        LABELLED_STAGE.write(with_mood_class(FEATURE_STAGE.read(spark, folder)), folder)

    stage_writers: dict[str, Callable[[], None]] = {
        quarantine_path(folder, "lines"): quarantine_rejected_lines,
        observations_path: write_observations,
        quarantine_path(folder, "readings"): quarantine_incomplete_readings,
        CALENDAR_STAGE.path(folder): write_calendar,
        INDICATOR_STAGE.path(folder): write_indicators,
        FEATURE_STAGE.path(folder): write_features,
        LABELLED_STAGE.path(folder): write_labelled,
    }
    input_fingerprint = compute_fingerprint(lines)
    for path, write_stage in stage_writers.items():
        write_once(spark, path, input_fingerprint, write_stage)
    return LABELLED_STAGE.read(spark, folder)
