"""Jobs that build daily rating and phone usage features and forecast next-day mood."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from panelspark.functions.columns import to_aliased_columns
from panelspark.models.next_day import train_forecaster
from panelspark.operators.next_day import build_next_day_features
from panelspark.operators.rollups import build_participant_day_panel
from panelspark.operators.splits import with_ordered_split
from panelspark.plans.cleaning import clean_all
from panelspark.plans.publishing import publish_reports
from panelspark.sources.stages import NEXT_DAY_STAGE
from panelspark.workspace import materialize

_FORECAST_COLUMNS = ("predicted", "mood_today", "train_mean")


def run_next_day_features(observations: DataFrame, folder: str) -> DataFrame:
    """Clean all readings, write the ``next_day`` feature stage to ``folder``, and return it."""
    panel = build_participant_day_panel(clean_all(observations, folder).readings)
    features = materialize(build_next_day_features(panel))
    NEXT_DAY_STAGE.write(features, folder)
    return features


def forecast_latest_dates(features: DataFrame) -> DataFrame:
    """Train on roughly the earliest 80% of rows and forecast the rest.

    The split falls on a date boundary, so no date appears in both the training and test sets.
    Returns an empty DataFrame if the training set is empty.
    """
    split = with_ordered_split(features.select("obs_date", "id"), ["obs_date", "id"])
    [(cutoff_date,)] = split.filter("is_test").agg(F.min("obs_date")).collect()
    is_train = col("obs_date") < lit(cutoff_date)
    forecaster = train_forecaster(features.filter(is_train))
    if forecaster is None:
        forecasts = features.limit(0).select(
            "*", *to_aliased_columns(train_mean="0D", predicted="0D")
        )
    else:
        forecasts = forecaster.forecast(features.filter(~is_train))
    return forecasts.select(
        "id", "obs_date", "mood_today", "target_mood", "train_mean", "predicted"
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute MAE and RMSE for the model and two baselines: today's mood and the training mean."""
    return (
        forecasts.unpivot("target_mood", list(_FORECAST_COLUMNS), "forecast", "value")
        .withColumn("error", expr("value - target_mood"))
        .groupBy("forecast")
        .agg(
            *to_aliased_columns(
                n="count(*)", mae="avg(abs(error))", rmse="sqrt(avg(error * error))"
            )
        )
    )


def run_next_day_forecast(observations: DataFrame, folder: str) -> DataFrame:
    """Forecast each participant's next-day mood for the latest dates and publish error metrics."""
    forecasts = materialize(
        forecast_latest_dates(run_next_day_features(observations, folder))
    )
    publish_reports(
        observations.sparkSession,
        folder,
        next_day_forecasts=lambda: forecasts,
        next_day_errors=lambda: compute_forecast_errors(forecasts),
    )
    return forecasts
