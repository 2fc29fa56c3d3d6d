"""Intermediate datasets passed between the cleaning, feature engineering and modelling stages."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelspark.functions.columns import quoted
from panelspark.operators.encoding import indicator_column_name
from panelspark.operators.features import (
    ROLLING_FEATURES,
    LAG_FEATURES,
    CYCLICAL_TIME_FEATURES,
)
from panelspark.operators.next_day import FIVE_DAY_FEATURES
from panelspark.sources import files
from panelspark.sources.csv_files import read_csv, write_csv
from panelspark.sources.tables import to_ddl_schema, write_parquet
from panelspark.study import STUDY_VARIABLES


@dataclass(frozen=True)
class Stage:
    """A CSV table with a header and an explicit schema, stored by name in a job's directory."""

    name: str
    types: Mapping[str, str]

    def path(self, folder: str) -> str:
        """Return the path of this stage under ``folder``."""
        return f"{folder}/{self.name}"

    def write(self, df: DataFrame, folder: str, expected_rows: int = 0) -> None:
        """Write the stage, overwriting previous output. It is gzipped if ``expected_rows`` is large."""
        write_csv(
            df.selectExpr(*map(quoted, self.types)),
            self.path(folder),
            expected=expected_rows,
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the stage using its schema."""
        has_string_columns = "string" in self.types.values()
        return read_csv(
            spark,
            self.path(folder),
            to_ddl_schema(self.types),
            multiline=has_string_columns,
        )


CLEANED_TYPES = {
    "value": "double",
    "id": "bigint",
    **dict.fromkeys(("month", "day", "hour", "minute", "second"), "int"),
    "datetime": "timestamp_ntz",
    **dict.fromkeys(CYCLICAL_TIME_FEATURES, "int"),
}
_FLAG_TYPES = {
    indicator_column_name(variable): "boolean" for variable in STUDY_VARIABLES
}
_FEATURE_TYPES = {
    "seq": "bigint",
    "id": "bigint",
    "datetime": "timestamp_ntz",
    **dict.fromkeys((*ROLLING_FEATURES, *LAG_FEATURES), "double"),
    **dict.fromkeys(CYCLICAL_TIME_FEATURES, "int"),
    "target_mood": "double",
}

CALENDAR_STAGE = Stage(
    "calendar", {"seq": "bigint", "variable": "string", **CLEANED_TYPES}
)
INDICATOR_STAGE = Stage("indicators", {"seq": "bigint", **CLEANED_TYPES, **_FLAG_TYPES})
MOOD_STAGE = Stage("mood_indicators", INDICATOR_STAGE.types)
FEATURE_STAGE = Stage("features", _FEATURE_TYPES)
LABELLED_STAGE = Stage("labelled", {**_FEATURE_TYPES, "mood_class": "int"})
NEXT_DAY_STAGE = Stage(
    "next_day",
    {"id": "bigint", "obs_date": "date", "day_of_week": "int", "frame_days": "int"}
    | dict.fromkeys(("mood_today", *FIVE_DAY_FEATURES, "target_mood"), "double"),
)


def quarantine(df: DataFrame, folder: str, name: str) -> None:
    """Write rows unchanged to the Parquet table ``quarantine/<name>`` in a job's directory."""
    write_parquet(df, quarantine_path(folder, name))


def quarantine_path(folder: str, name: str) -> str:
    """Return the path that :func:`quarantine` writes to."""
    return f"{folder}/quarantine/{name}"


def compute_fingerprint(df: DataFrame) -> str:
    """Return an order-independent digest of the rows in ``df``."""
    row_hash = f"CAST(xxhash64({', '.join(map(quoted, df.columns))}) AS decimal(28))"
    [(row_count, digest)] = df.selectExpr(
        "count(*)", f"coalesce(sum({row_hash}), 0)"
    ).collect()
    return f"{row_count}-{int(digest) % 2**64:016x}"


def write_once(
    spark: SparkSession, path: str, input_fingerprint: str, write_fn: Callable[[], None]
) -> None:
    """Call ``write_fn`` to populate ``path``, unless a previous run completed with the same input.

    ``input_fingerprint`` comes from :func:`compute_fingerprint`. The completion marker is written
    only after ``write_fn`` returns, so partial output and output from other input are never reused.
    """
    marker_path = f"{path}/_FINISHED-{input_fingerprint}"
    if not files.exists(spark, marker_path):
        write_fn()
        files.write_text_atomically(spark, marker_path, "")
