"""A ridge regression of the next day's mean mood, fitted by MLlib in one pass."""

from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    coalesce,
    count,
    greatest,
    least,
    lit,
)

from panelspark.functions.calendar import DAY_NAMES
from panelspark.operators.next_day import FIVE_DAY_FEATURES, USAGE_FEATURES

_NUMERIC_FEATURES = ("mood_today", *FIVE_DAY_FEATURES)


def _feature_vector(train_stats: Row) -> Column:
    """Assemble the features, imputing nulls with training means and clipping to the training range.

    Phone usage is long-tailed, so it is log-scaled with asinh. The day of week is one-hot encoded.
    """
    features = []
    for name in _NUMERIC_FEATURES:
        low, mean, high = (lit(stat or 0.0) for stat in train_stats[name])
        clipped = least(greatest(coalesce(name, mean), low), high)
        features.append(asinh(clipped) if name in USAGE_FEATURES else clipped)
    weekday_flags = [F.col("day_of_week") == day + 1 for day in range(len(DAY_NAMES))]
    return array_to_vector(
        array(*(col.cast("double") for col in (*features, *weekday_flags)))
    )


class Forecaster(NamedTuple):
    """A fitted linear model, with the min, mean and max of each column in its training data."""

    line: LinearRegressionModel
    ranges: Row

    def forecast(self, df: DataFrame) -> DataFrame:
        """Add the target's training mean as ``train_mean`` and its forecast as ``predicted``."""
        train_mean = lit(self.ranges.target_mood[1]).alias("train_mean")
        features_df = df.select(
            "*", train_mean, _feature_vector(self.ranges).alias("features")
        )
        return self.line.transform(features_df).drop("features")


def train_forecaster(
    train_df: DataFrame, prior_strength: float = 20.0
) -> Forecaster | None:
    """Fit a ridge regression to predict ``target_mood``. Return None for empty input.

    The L2 penalty is equivalent to about ``prior_strength`` pseudo-observations, so it stabilizes
    the coefficients in a small study and has little effect in a large one.
    """
    train_stats = train_df.agg(
        count("*").alias("rows"),
        *(
            array(F.min(c), avg(c), F.max(c)).alias(c)
            for c in (*_NUMERIC_FEATURES, "target_mood")
        ),
    ).first()
    if train_stats.rows == 0:
        return None
    estimator = LinearRegression(
        labelCol="target_mood",
        predictionCol="predicted",
        regParam=prior_strength / train_stats.rows,
        solver="normal",
    )
    examples = train_df.select(
        "target_mood", _feature_vector(train_stats).alias("features")
    )
    return Forecaster(estimator.fit(examples), train_stats)
