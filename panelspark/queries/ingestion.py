"""Queries that ingest CSV exports and upsert uploads into the stored readings table."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.plans.export_chain import run_export_chain
from panelspark.plans.ingest import run_ingest
from panelspark.plans.uploads import (
    upsert_uploads,
    refresh_features,
    init_readings_table,
)
from panelspark.sources.csv_files import read_csv_inferred, write_csv
from panelspark.sources.exports import (
    parse_lines,
    select_rejected_lines,
    unpack_export_files,
)
from panelspark.sources.files import list_data_files
from panelspark.sources.stages import compute_fingerprint
from panelspark.sources.tables import (
    as_observations,
    read_observations,
    read_table,
    read_uploads,
    table_path,
)
from panelspark.sources.versioned_table import VersionedTable
from panelspark.workspace import new_scratch_path


def ingest_observation_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack the archived CSV exports into a typed table, quarantining malformed lines."""
    folder = output_dir or new_scratch_path(spark, "ingest")
    files = unpack_export_files(
        read_table(spark, data_dir, "export_lines"), f"{folder}/exports"
    )
    return run_ingest(files, folder)


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each malformed export line with the first validation rule it fails."""
    return select_rejected_lines(
        parse_lines(read_table(spark, data_dir, "export_lines"))
    )


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the readings as CSV and read them back with schema inference."""
    folder = f"{output_dir or new_scratch_path(spark, 'export')}/observations_csv"
    write_csv(read_observations(spark, data_dir), folder)
    return as_observations(
        read_csv_inferred(spark, folder, ("id", "variable"), multiline=True)
    )


def csv_to_labelled_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline from CSV exports to the labelled table, reusing completed stages."""
    lines = read_table(spark, data_dir, "export_lines")
    return run_export_chain(
        lines, output_dir or new_scratch_path(spark, "export-chain")
    )


def _load_readings_table(
    spark: SparkSession, data_dir: str, folder: str
) -> VersionedTable:
    fingerprint = compute_fingerprint(
        list_data_files(spark, table_path(data_dir, "observations"))
    )
    return init_readings_table(read_observations(spark, data_dir), folder, fingerprint)


def merge_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late readings and corrections into a copy of the stored readings."""
    folder = output_dir or new_scratch_path(spark, "merge")
    readings_table = _load_readings_table(spark, data_dir, folder)
    upsert_uploads(readings_table, read_uploads(spark, data_dir), folder)
    return readings_table.read().drop("received_at")


def refresh_features_after_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the labelled table, upsert the uploads, and recompute only affected participants."""
    folder = output_dir or new_scratch_path(spark, "refresh")
    readings_table = _load_readings_table(spark, data_dir, folder)
    refresh_features(readings_table, folder)
    upsert_uploads(readings_table, read_uploads(spark, data_dir), folder)
    return refresh_features(readings_table, folder)
