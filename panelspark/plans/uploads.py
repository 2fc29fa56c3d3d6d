"""Upsert uploads into the readings table and incrementally refresh the derived features."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelspark.operators.encoding import build_participant_codes
from panelspark.operators.features import build_mood_features, with_mood_class
from panelspark.operators.outliers import (
    flag_discrete_variables,
    repair_against_recent,
    repair_against_series,
)
from panelspark.operators.selection import filter_by_variables, filter_valid_readings
from panelspark.operators.skew import LookupTable, join_lookup
from panelspark.operators.uploads import (
    as_stored_readings,
    as_uploaded_readings,
    current_readings,
    filter_invalid_uploads,
)
from panelspark.plans.cleaning import impute_missing_values
from panelspark.session import run_concurrently
from panelspark.sources.stages import LABELLED_STAGE, compute_fingerprint, quarantine
from panelspark.sources.tables import (
    OBSERVATION_TYPES,
    OBSERVATIONS_SCHEMA,
    to_ddl_schema,
)
from panelspark.sources.versioned_table import VersionedTable
from panelspark.study import MOOD
from panelspark.workspace import materialize

_READINGS_TABLE_SCHEMA = (
    f"{OBSERVATIONS_SCHEMA}, upload_id bigint, received_at timestamp_ntz, origin string"
)
# Labelled rows are keyed by raw id because a single upload can change every participant's code.
_FEATURES_TABLE_SCHEMA = to_ddl_schema({**LABELLED_STAGE.types, "id": "string"})
_CODES_SCHEMA = "id string, first_seq bigint, code bigint"


def open_readings_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Open the versioned readings table in ``folder``."""
    return VersionedTable(
        spark, f"{folder}/readings", _READINGS_TABLE_SCHEMA, ["seq"], current_readings
    )


def init_readings_table(
    observations: DataFrame, folder: str, source: str | None = None
) -> VersionedTable:
    """Open the readings table, initializing it from ``observations`` if it does not exist.

    ``source`` identifies the observations and defaults to a fingerprint of all their rows. Raises
    ``ValueError`` if the table was initialized from a different source.
    """
    readings = open_readings_table(observations.sparkSession, folder)
    source = source or compute_fingerprint(observations)
    if readings.version.number == 0:
        readings.overwrite(as_stored_readings(observations), source=source)
    elif readings.version.notes.get("source") != source:
        raise ValueError(
            f"the observations have changed since {folder} was made; use a new folder"
        )
    return readings


def upsert_uploads(readings: VersionedTable, uploads: DataFrame, folder: str) -> None:
    """Upsert the valid ``uploads``, and put the others in ``quarantine/uploads`` of ``folder``.

    Only the delivery's winners are written, and no stored reading is read. The quarantined rows are
    filed under their own digest, so a rerun does not double them.
    """

    def quarantine_invalid_uploads() -> None:
        invalid = filter_invalid_uploads(uploads)
        quarantine(invalid, folder, f"uploads/delivery={compute_fingerprint(invalid)}")

    latest_readings = current_readings(as_uploaded_readings(uploads))
    run_concurrently(
        readings.spark,
        quarantine_invalid_uploads,
        lambda: readings.upsert(latest_readings),
    )


def read_labelled_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labelled table in ``folder`` as of the last completed :func:`refresh_features`."""
    labelled = _open_labelled_rows_table(spark, folder)
    with_codes = join_lookup(
        labelled.read(), _read_participant_codes(labelled), ["id"], "inner"
    )
    return with_codes.withColumn("id", col("code")).select(*LABELLED_STAGE.types)


def refresh_features(readings: VersionedTable, folder: str) -> DataFrame:
    """Incrementally refresh the labelled table in ``folder`` from ``readings`` and return it.

    The result matches a full rebuild, but only participants whose ratings changed are recomputed
    and rewritten. Two tables derive from the readings: the imputed ratings and the labelled rows.
    Each records its source version, so an interrupted refresh resumes where it stopped.
    """
    spark = readings.spark
    ratings = VersionedTable(
        spark, f"{folder}/filled_ratings", OBSERVATIONS_SCHEMA, ["id"]
    )
    labelled = _open_labelled_rows_table(spark, folder)
    if labelled.version.notes.get("readings") != readings.version.number:
        codes_dir_name, _ = run_concurrently(
            spark,
            lambda: _write_participant_codes(labelled, readings),
            lambda: _refresh_ratings(ratings, readings),
        )
        _refresh_labelled(labelled, ratings, codes_dir_name)
    return read_labelled_table(spark, folder)


def _open_labelled_rows_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{folder}/labelled_rows", _FEATURES_TABLE_SCHEMA, ["id"]
    )


def _read_participant_codes(labelled: VersionedTable) -> DataFrame:
    path = f"{labelled.folder}/codes/{labelled.version.notes['codes']}"
    return labelled.spark.read.schema(_CODES_SCHEMA).parquet(path)


def _get_unprocessed_uploads(
    table: VersionedTable, readings: VersionedTable
) -> DataFrame | None:
    """Return uploads merged since ``table`` was last refreshed, or None if it needs a rebuild."""
    return readings.updates_since(table.version.notes.get("readings", -1))


def _write_participant_codes(labelled: VersionedTable, readings: VersionedTable) -> str:
    """Recompute and write the participant codes, and return the name of the output directory.

    An incremental run only looks up participants who are new, received an earlier reading, or had
    their first reading reassigned to another participant.
    """
    uploads = _get_unprocessed_uploads(labelled, readings)
    if uploads is None:
        candidate_seqs = readings.read()
    else:
        candidate_seqs = _read_participant_codes(labelled).selectExpr(
            "id", "first_seq AS seq"
        )
        min_upload_seqs = uploads.groupBy("id").agg(F.min("seq").alias("uploaded"))
        new_or_earlier = min_upload_seqs.join(candidate_seqs, "id", "left").filter(
            "seq IS NULL OR uploaded < seq"
        )
        reassigned = candidate_seqs.join(
            uploads.selectExpr("seq", "id AS owner"), "seq"
        ).filter("owner != id")
        affected_ids = LookupTable(
            new_or_earlier.select("id").union(reassigned.select("id")).distinct(),
            ["id"],
        )
        if affected_ids.measured.rows:
            affected_seqs = affected_ids.join(
                readings.read().select("id", "seq"), "left_semi"
            )
            candidate_seqs = affected_ids.join(candidate_seqs, "left_anti").union(
                affected_seqs
            )
    dir_name = uuid.uuid4().hex
    build_participant_codes(candidate_seqs).drop("row_count").write.parquet(
        f"{labelled.folder}/codes/{dir_name}"
    )
    return dir_name


def _refresh_ratings(ratings: VersionedTable, readings: VersionedTable) -> None:
    readings_version = readings.version.number
    if ratings.version.notes.get("readings") == readings_version:
        return
    mood = filter_by_variables(filter_valid_readings(readings.read()), MOOD).select(
        *OBSERVATION_TYPES
    )
    uploads = _get_unprocessed_uploads(ratings, readings)
    if uploads is None:
        ratings.overwrite(
            impute_missing_values(materialize(mood)), readings=readings_version
        )
        return
    uploaded_ids = filter_by_variables(uploads, MOOD).select("id")
    overwritten_ids = join_lookup(
        ratings.read(), uploads.select("seq"), ["seq"], "left_semi"
    ).select("id")
    affected_ids = LookupTable(uploaded_ids.union(overwritten_ids).distinct(), ["id"])
    imputed = impute_missing_values(materialize(affected_ids.join(mood, "left_semi")))
    ratings.upsert(imputed, cleared=affected_ids.table, readings=readings_version)


def _refresh_labelled(
    labelled: VersionedTable, ratings: VersionedTable, codes_dir_name: str
) -> None:
    imputed = ratings.read()
    # Mood is classified as discrete or continuous across all participants. If that changes, so
    # does every outlier fence, which forces a full rebuild.
    mood_stats = flag_discrete_variables(imputed).first()
    is_discrete, max_series_rows = (
        (mood_stats.is_discrete, mood_stats.row_count) if mood_stats else (True, 0)
    )
    metadata = {
        "ratings": ratings.version.number,
        "discrete": is_discrete,
        "codes": codes_dir_name,
    }
    metadata |= ratings.version.notes

    def build_labelled_rows(df: DataFrame) -> DataFrame:
        repair_fn = repair_against_series if is_discrete else repair_against_recent
        repaired = repair_fn(df, longest=max_series_rows)
        return with_mood_class(
            build_mood_features(repaired.withColumnRenamed("time", "datetime"))
        )

    updates = ratings.updates_since(labelled.version.notes.get("ratings", -1))
    if updates is None or labelled.version.notes["discrete"] != is_discrete:
        labelled.overwrite(build_labelled_rows(imputed), **metadata)
    else:
        affected_ids = LookupTable(updates.select("id").distinct(), ["id"])
        labelled.upsert(
            build_labelled_rows(affected_ids.join(imputed, "left_semi")),
            cleared=affected_ids.table,
            **metadata,
        )
