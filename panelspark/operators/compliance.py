"""Rating compliance metrics. Rating frequency determines the horizon of a next-rating forecast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from panelspark.functions.calendar import whole_seconds_between
from panelspark.functions.columns import to_aliased_columns
from panelspark.functions.labels import mood_class
from panelspark.operators.series_windows import with_shifted_values


def compute_rating_compliance(ratings: DataFrame) -> DataFrame:
    """Compute prompt and answer counts, day coverage and the longest gap for each participant.

    Each distinct timestamp is one prompt, regardless of duplicates, and is answered if any of its
    rows has a non-null value. Days are counted from the first prompt to the last, so unanswered days
    after a dropout are included. Rows are aggregated by day before sorting, which limits each window
    partition to one row per calendar day.
    """
    day_window = Window.partitionBy("id").orderBy("day")
    previous_answer_day = F.max("answered").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_start = coalesce(previous_answer_day, F.min("day").over(day_window) - 1)
    return (
        ratings.groupBy("id", "time")
        .agg(*to_aliased_columns(has_value="count(value) > 0"))
        .groupBy("id", *to_aliased_columns(day="date(time)"))
        .agg(*to_aliased_columns(prompts="count(*)", answers="count_if(has_value)"))
        .withColumn("answered", expr("if(answers > 0, day, NULL)"))
        .withColumn("silence", datediff("day", gap_start) - expr("int(answers > 0)"))
        .groupBy("id")
        .agg(
            *to_aliased_columns(
                prompts="sum(prompts)",
                answers="sum(answers)",
                first_answer="min(answered)",
                last_answer="max(answered)",
                days_answered="count(answered)",
                day_coverage="count(answered) / (datediff(max(day), min(day)) + 1)",
                longest_silence_days="max(silence)",
            )
        )
    )


def compute_change_by_horizon(
    ratings: DataFrame, hours: Sequence[int] = (1, 3, 6, 12, 24, 120)
) -> DataFrame:
    """Summarise the change between consecutive ratings, bucketed by the time between them.

    Each pair is assigned to the largest threshold in ``hours`` that has elapsed, or to 0 if none has.
    """
    answers_df = ratings.filter("value IS NOT NULL").withColumn(
        "answer", struct("time", "value")
    )
    elapsed_seconds = whole_seconds_between("time", col("next.time"))
    reached_thresholds = [
        when(elapsed_seconds >= 3600 * threshold, threshold) for threshold in hours
    ]
    is_same_class = mood_class("value") == mood_class(col("next.value"))
    return (
        with_shifted_values(answers_df, {"next": -1}, value="answer")
        .filter("next IS NOT NULL")
        .groupBy(greatest(lit(0), *reached_thresholds).alias("from_hours"))
        .agg(
            *to_aliased_columns(
                n="count(*)", mean_abs_change="avg(abs(next.value - value))"
            ),
            avg(is_same_class.cast("int")).alias("same_class_share"),
        )
    )
