"""Data profiling for tables of readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    posexplode,
    struct,
    try_divide,
)

from panelspark.functions.calendar import whole_days_between
from panelspark.functions.columns import as_column, to_aliased_columns
from panelspark.functions.text import format_decimal, format_timestamp
from panelspark.functions.values import finite_or_null, sample_std
from panelspark.operators.quartiles import QUARTILES, compute_group_quartiles
from panelspark.operators.selection import get_numeric_columns
from panelspark.workspace import materialize


def compute_column_completeness(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type and non-null and null counts, in a single pass."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("place"),
            lit(dtype).alias("data_type"),
            count("*").alias("row_count"),
            count(as_column(name)).alias("non_missing"),
        )
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return (
        df.agg(array(*column_stats).alias("columns"))
        .selectExpr("inline(columns)")
        .selectExpr("*", "row_count - non_missing AS missing")
    )


def missing_by_participant(observations: DataFrame) -> DataFrame:
    """Count missing values per participant, omitting participants with none."""
    missing_df = observations.filter("id IS NOT NULL AND value IS NULL")
    return missing_df.groupBy("id").agg(count("*").alias("missing"))


def describe_numeric(df: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    columns = get_numeric_columns(df)
    finite_cols = [
        finite_or_null(as_column(name).cast("double")).alias(name) for name in columns
    ]
    unpivoted = df.select(finite_cols).unpivot([], None, "column_name", "value")
    aggregates = to_aliased_columns(
        n="count(value)", mean="avg(value)", low="min(value)", high="max(value)"
    )
    # Add a null row per column so an empty table still lists its columns; nulls affect no statistic.
    column_names = explode(lit(columns))
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        column_names, lit(None)
    )
    summary = materialize(
        unpivoted.union(placeholders)
        .groupBy("column_name")
        .agg(*aggregates, sample_std("value").alias("std_dev"))
    )
    group_sizes = summary.selectExpr("column_name", "n AS row_count")
    quartiles = compute_group_quartiles(
        unpivoted, ["column_name"], sizes=group_sizes
    ).drop("n")
    return summary.join(quartiles, "column_name", "left").selectExpr(
        "column_name",
        "n",
        "mean",
        "std_dev",
        "low AS min_value",
        *QUARTILES,
        "high AS max_value",
    )


def compute_coverage_stats(
    observations: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute row, missing and exact distinct counts and the time span, overall or by ``keys``."""
    return (
        observations.groupBy(*keys)
        .agg(
            *to_aliased_columns(
                row_count="count(*)",
                missing="count(*) - count(value)",
                participants="1L" if "id" in keys else "count(DISTINCT id)",
                variables="count(DISTINCT variable)",
                dates="count(DISTINCT date(time))",
                start_time="min(time)",
                end_time="max(time)",
            )
        )
        .withColumn("whole_days", whole_days_between("start_time", "end_time"))
    )


def compute_recording_coverage(observations: DataFrame) -> DataFrame:
    """Run :func:`compute_coverage_stats` for the whole study (empty id) and for each participant."""
    study_stats = compute_coverage_stats(observations).select(
        *to_aliased_columns(scope="'study'", id="''"), "*"
    )
    participant_stats = compute_coverage_stats(
        observations.filter("id IS NOT NULL"), ["id"]
    )
    return study_stats.union(
        participant_stats.select(*to_aliased_columns(scope="'participant'"), "*")
    ).drop("missing")


def build_dataset_overview(observations: DataFrame) -> DataFrame:
    """Return nine summary metrics as strings, one row per ``metric``, with ``place`` as the order."""
    missing_pct = try_divide(col("missing") * 100, "row_count")
    # Labels and order match the published overview.
    metrics = {
        "Total Records": col("row_count"),
        "Unique Patients": col("participants"),
        "Time Range Start": format_timestamp("start_time"),
        "Time Range End": format_timestamp("end_time"),
        "Total Variables": col("variables"),
        "Total Missing Values": col("missing"),
        "Missing Percentage": concat(format_decimal(missing_pct, 1), lit("%")),
        "Recording Days": col("dates"),
        "Avg Records per Day": format_decimal(try_divide("row_count", "dates"), 1),
    }
    values = array(*(value.cast("string") for value in metrics.values()))
    return (
        compute_coverage_stats(observations)
        .select(posexplode(values).alias("index", "value"))
        .select(
            get(lit(list(metrics)), col("index")).alias("metric"),
            *to_aliased_columns(place="index + 1"),
            "value",
        )
    )
