"""Features and labels for predicting the next mood rating."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit

from panelspark import settings
from panelspark.functions.calendar import cyclical_time_fields
from panelspark.functions.columns import as_column, quoted
from panelspark.functions.labels import mood_class, one_hot_label
from panelspark.functions.values import TOLERANCE
from panelspark.operators.selection import filter_complete_rows
from panelspark.operators.series_windows import (
    FIVE_DAYS,
    with_shifted_values,
    with_trailing_stats,
)
from panelspark.operators.skew import get_max_group_size
from panelspark.workspace import materialize, materialize_and_measure

ROLLING_FEATURES = ("mood_5day_mean", "mood_5day_std")
LAG_FEATURES = {"mood_lag_1": 1, "mood_lag_2": 2, "mood_lag_3": 3}
CYCLICAL_TIME_FEATURES = ("day_of_week", "time_of_day", "is_weekend")

FEATURES = (*ROLLING_FEATURES, *LAG_FEATURES, *CYCLICAL_TIME_FEATURES)
NETWORK_FEATURES = (*LAG_FEATURES, *ROLLING_FEATURES, *CYCLICAL_TIME_FEATURES)


def build_mood_history(
    ratings: DataFrame, window_duration: timedelta = FIVE_DAYS
) -> DataFrame:
    """Compute the eight features for each rating, with the next rating as ``target_mood``.

    ``ratings`` has ``seq``, ``id``, ``datetime`` and ``value``. Lags and the target are offset by
    rows, not days, so the target may be minutes or weeks away. Unavailable values are null.
    """
    order_by = ("datetime", "seq")
    offsets = {**LAG_FEATURES, "target_mood": -1}
    projected_df, metrics = materialize_and_measure(
        ratings.select("seq", "id", "datetime", "value")
    )
    row_count = metrics.rows
    group_limit = settings.group_rows(ratings.sparkSession)
    max_group_size = (
        row_count
        if row_count <= group_limit
        else get_max_group_size(projected_df, ["id"])
    )
    rolling_df = with_trailing_stats(
        projected_df,
        window_duration,
        ["id"],
        order_by,
        longest=max_group_size,
        expected=row_count,
    )
    if max_group_size > group_limit:
        # Materialize because handling oversized series separately scans the input more than once.
        rolling_df = materialize(rolling_df)
    shifted_df = with_shifted_values(
        rolling_df, offsets, ["id"], order_by, longest=max_group_size
    )
    return (
        shifted_df.withColumnsRenamed(dict(zip(("mean", "std"), ROLLING_FEATURES)))
        .withColumns(cyclical_time_fields("datetime"))
        .select("seq", "id", "datetime", *FEATURES, "target_mood")
    )


def build_mood_features(
    ratings: DataFrame, window_duration: timedelta = FIVE_DAYS
) -> DataFrame:
    """Return the rows of :func:`build_mood_history` that have every feature and a target."""
    return filter_complete_rows(build_mood_history(ratings, window_duration))


def get_latest_features(history: DataFrame) -> DataFrame:
    """Return each participant's latest :func:`build_mood_history` row, if it has every feature.

    After cleaning, a series is either fully populated or entirely null, so among rows with complete
    features only the latest has a null target.
    """
    return filter_complete_rows(history.filter("target_mood IS NULL"), FEATURES).drop(
        "target_mood"
    )


def with_mood_class(features: DataFrame) -> DataFrame:
    """Label each row with the class of its target."""
    return features.withColumn("mood_class", mood_class("target_mood"))


def with_z_scores(
    df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Add a z-score ``z_<name>`` for each column, using its mean and population standard deviation.

    The statistics are computed on ``fit_on``, which defaults to ``df``. Constant columns yield 0.
    """
    [column_stats] = (
        (df if fit_on is None else fit_on)
        .selectExpr(
            *(
                f"(avg({name}), stddev_pop({name}), max({name}) - min({name}) >= {TOLERANCE})"
                for name in map(quoted, columns)
            )
        )
        .collect()
    )
    return df.withColumns(
        {
            f"z_{name}": (as_column(name) - mean) / std if has_variance else lit(0.0)
            for name, (mean, std, has_variance) in zip(columns, column_stats)
        }
    )


def with_network_inputs(
    labelled_df: DataFrame, fit_on: DataFrame | None = None
) -> DataFrame:
    """Add the standardised features, a single-timestep ``sequence`` and the one-hot ``label``."""
    feature_vector = array(*(f"z_{name}" for name in NETWORK_FEATURES))
    return with_z_scores(labelled_df, NETWORK_FEATURES, fit_on).withColumns(
        {"sequence": array(feature_vector), "label": one_hot_label("mood_class")}
    )
