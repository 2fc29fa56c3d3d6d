"""Upsert late-arriving readings and corrections. Each upload is a full record keyed by ``seq``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

from panelspark.functions.columns import to_aliased_columns
from panelspark.operators.selection import filter_complete_rows, filter_incomplete_rows
from panelspark.study import CELL_KEYS

_REQUIRED_COLUMNS = ("seq", *CELL_KEYS)
_PAYLOAD_COLUMNS = (*CELL_KEYS, "value", "upload_id", "received_at")


def filter_valid_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return the uploads that have a ``seq``, participant id, time and variable."""
    return filter_complete_rows(uploads_df, _REQUIRED_COLUMNS)


def filter_invalid_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return the uploads that are missing a required field, each with a ``reason``."""
    return filter_incomplete_rows(uploads_df, _REQUIRED_COLUMNS)


def as_stored_readings(observations: DataFrame) -> DataFrame:
    """Convert existing, never-uploaded readings to the input schema of :func:`current_readings`."""
    null_upload_cols = to_aliased_columns(
        upload_id="bigint(NULL)", received_at="CAST(NULL AS timestamp_ntz)"
    )
    return observations.select(
        "seq",
        *CELL_KEYS,
        "value",
        *null_upload_cols,
        *to_aliased_columns(origin="'kept'")
    )


def as_uploaded_readings(uploads_df: DataFrame) -> DataFrame:
    """Convert the valid uploads to the input schema of :func:`current_readings`."""
    return filter_valid_uploads(uploads_df).select(
        "seq", *_PAYLOAD_COLUMNS, *to_aliased_columns(origin="'inserted'")
    )


def current_readings(versions_df: DataFrame) -> DataFrame:
    """Return the latest version of each uploaded ``seq``, by ``received_at`` then ``upload_id``.

    Uploaded versions take precedence over the original record. ``origin`` is ``updated`` if the
    reading existed before any upload, and ``inserted`` otherwise. Partial aggregation drops
    superseded versions before the shuffle, so heavily duplicated readings are cheap.
    """
    latest_version = max_by(
        struct(*_PAYLOAD_COLUMNS), struct("received_at", "upload_id")
    ).alias("newest")
    origin = to_aliased_columns(
        origin="if(bool_and(origin = 'inserted'), 'inserted', 'updated')"
    )
    return (
        versions_df.groupBy("seq")
        .agg(latest_version, *origin)
        .select("seq", "newest.*", "origin")
    )
