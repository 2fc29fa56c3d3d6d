"""Time-based rollups. Readings are pooled, so frequent reporters carry more weight.

Each rollup uses map-side partial aggregation, so a hot participant or variable causes no skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    try_divide,
    weekofyear,
    when,
)

from panelspark.functions.calendar import (
    DAY_NAMES,
    day_name,
    day_of_week,
    iso_week_fields,
)
from panelspark.functions.columns import to_aliased_columns
from panelspark.functions.text import strip_app_category_prefix
from panelspark.operators.ordering import (
    take_top_n,
    with_global_row_number,
    with_group_row_number,
)
from panelspark.operators.selection import (
    filter_complete_rows,
    filter_by_family,
    filter_by_variables,
    filter_valid_readings,
)
from panelspark.study import (
    ACTIVITY,
    APP_FAMILY,
    AROUSAL,
    CALL,
    MOOD,
    SCREEN,
    SMS,
    VALENCE,
)

_COUNT_AND_MEAN_AGGS = {"n": "count(value)", "mean": "avg(value)"}
_TOTAL_EXPR = "coalesce(sum(value), 0)"


def _drop_null_time_or_variable(observations: DataFrame) -> DataFrame:
    return filter_complete_rows(observations, ["time", "variable"])


def daily_rollup(
    observations: DataFrame, keys: Sequence[str] = ("variable",)
) -> DataFrame:
    """Return row count, non-null count, mean and total per ``keys`` and ``obs_date``.

    Also supports streaming DataFrames.
    """
    return (
        filter_complete_rows(observations, [*keys, "time"])
        .groupBy(*keys, *to_aliased_columns(obs_date="date(time)"))
        .agg(
            *to_aliased_columns(
                row_count="count(*)", **_COUNT_AND_MEAN_AGGS, total=_TOTAL_EXPR
            )
        )
    )


def compute_hourly_totals(observations: DataFrame) -> DataFrame:
    """Return counts, total, min and max per ``variable``, ``obs_date`` and ``hour``.

    Null keys are included. :func:`roll_up_totals` can derive any coarser aggregate from this small
    table without rescanning the observations.
    """
    return observations.groupBy(
        "variable", *to_aliased_columns(obs_date="date(time)", hour="hour(time)")
    ).agg(
        *to_aliased_columns(
            first_seq="min(seq)",
            row_count="count(*)",
            n="count(value)",
            total=_TOTAL_EXPR,
            min_value="min(value)",
            max_value="max(value)",
        )
    )


def roll_up_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate the output of :func:`compute_hourly_totals` by ``keys`` and add the ``mean``."""
    return totals.groupBy(*keys).agg(
        *to_aliased_columns(
            first_seq="min(first_seq)",
            row_count="sum(row_count)",
            n="sum(n)",
            total="sum(total)",
            min_value="min(min_value)",
            max_value="max(max_value)",
            mean="try_divide(sum(total), sum(n))",
        )
    )


def compute_daily_usage(totals: DataFrame) -> DataFrame:
    """Roll up :func:`compute_hourly_totals` by date for mood and every app variable."""
    return roll_up_totals(
        filter_by_family(totals, also=[MOOD]), ["variable", "obs_date"]
    )


def compute_hourly_means(observations: DataFrame) -> DataFrame:
    """Return each variable's mean by hour of day, omitting hours with no rows."""
    by_hour = _drop_null_time_or_variable(observations).groupBy(
        "variable", *to_aliased_columns(hour="hour(time)")
    )
    return by_hour.agg(*to_aliased_columns(**_COUNT_AND_MEAN_AGGS))


def compute_weekday_means(observations: DataFrame) -> DataFrame:
    """Return each variable's mean for all seven days of the week, or null if a day has no values."""
    return (
        _drop_null_time_or_variable(observations)
        .groupBy("variable", day_of_week("time").alias("day"))
        .agg(struct(*to_aliased_columns(**_COUNT_AND_MEAN_AGGS)).alias("found"))
        .groupBy("variable")
        .agg(*to_aliased_columns(week="map_from_entries(collect_list((day, found)))"))
        .withColumn("day_of_week", expr(f"explode(sequence(1, {len(DAY_NAMES)}))"))
        .select(
            "variable",
            "day_of_week",
            *to_aliased_columns(day_index="day_of_week - 1"),
            day_name("day_of_week").alias("day_name"),
            *to_aliased_columns(
                n="coalesce(week[day_of_week].n, 0)", mean="week[day_of_week].mean"
            ),
        )
    )


def compute_iso_week_means(observations: DataFrame) -> DataFrame:
    """Return each variable's mean per ISO week, plus that week's ``merged_mean`` across years."""
    week_window = Window.partitionBy("variable", "iso_week")
    merged_mean = try_divide(
        F.sum("total").over(week_window), F.sum("n").over(week_window)
    )
    return (
        _drop_null_time_or_variable(observations)
        .withColumns(iso_week_fields("time"))
        .groupBy("variable", "iso_year", "iso_week")
        .agg(*to_aliased_columns(**_COUNT_AND_MEAN_AGGS, total=_TOTAL_EXPR))
        .withColumn("merged_mean", merged_mean)
        .drop("total")
    )


def compute_category_totals(
    observations: DataFrame, family: str = APP_FAMILY
) -> DataFrame:
    """Sum each variable in a family, including negative values, and rank by descending total."""
    totals = (
        filter_by_family(observations, family)
        .groupBy("variable")
        .agg(*to_aliased_columns(total=_TOTAL_EXPR))
    )
    return with_global_row_number(
        totals, [F.round("total", 6).desc(), "variable"]
    ).select(
        "variable",
        strip_app_category_prefix("variable", family).alias("category"),
        "total",
        col("place").cast("int"),
    )


def build_participant_day_panel(observations: DataFrame) -> DataFrame:
    """Build one row per participant and day with mean ratings, mean activity and usage totals."""
    variable = col("variable")
    value = col("value")
    avg_variables = {
        "mood": MOOD,
        "arousal": AROUSAL,
        "valence": VALENCE,
        "activity": ACTIVITY,
    }
    sum_conditions = {name: variable == name for name in (SCREEN, CALL, SMS)}
    sum_conditions["app"] = variable.contains(APP_FAMILY)
    return (
        filter_valid_readings(observations)
        .groupBy("id", *to_aliased_columns(obs_date="date(time)"))
        .agg(
            count("*").alias("row_count"),
            *(
                avg(when(variable == source, value)).alias(f"{name}_avg")
                for name, source in avg_variables.items()
            ),
            *(
                coalesce(F.sum(when(condition, value)), lit(0.0)).alias(f"{name}_total")
                for name, condition in sum_conditions.items()
            ),
        )
    )


def get_top_reporters(
    observations: DataFrame, variable: str = MOOD, k: int = 5
) -> DataFrame:
    """Return the ``k`` ids with the most rows for a variable, breaking ties by ascending id."""
    report_counts = (
        filter_by_variables(observations, variable)
        .filter("id IS NOT NULL")
        .groupBy("id")
        .count()
    )
    return take_top_n(report_counts, [-col("count"), "id"], k, "reporter_rank")


def get_top_reporter_series(
    observations: DataFrame, variable: str = MOOD, k: int = 5
) -> DataFrame:
    """Return the variable's rows for :func:`get_top_reporters`, numbered by time (nulls last)."""
    # Safe to broadcast: there are at most ``k`` rows, regardless of the input size.
    top_reporters = broadcast(
        get_top_reporters(observations, variable, k).drop("count")
    )
    series = filter_by_variables(observations, variable).join(top_reporters, "id")
    return with_group_row_number(
        series, ["id"], [asc_nulls_last("time"), "seq"]
    ).select("seq", "id", "reporter_rank", "place", "time", "value")


def build_summary_series(totals: DataFrame) -> DataFrame:
    """Build the data for the overview charts, with one row per ``chart`` and ``label``.

    Each row from :func:`compute_hourly_totals` is unpivoted into one row per chart that uses it.
    ``amount`` is a total for app usage and a mean otherwise.
    """
    variable = col("variable")
    date = col("obs_date")
    chart_labels = {
        "weekday_mood": when(variable == MOOD, day_name(day_of_week(date))),
        "week_mood": when(variable == MOOD, weekofyear(date)),
        "hour_mood": when(variable == MOOD, col("hour")),
        **{
            f"daily_{name}": when(variable == name, date)
            for name in (MOOD, ACTIVITY, SCREEN)
        },
        "app_total": when(variable.contains(APP_FAMILY), variable),
    }
    points = (
        totals.select(
            "n",
            "total",
            *(
                label.cast("string").alias(chart)
                for chart, label in chart_labels.items()
            ),
        )
        .unpivot(["n", "total"], None, "chart", "label")
        .filter("label IS NOT NULL")
    )
    weekday_defaults = totals.sparkSession.range(1, 8, numPartitions=1).select(
        *to_aliased_columns(n="0", total="0", chart="'weekday_mood'"),
        day_name(col("id").cast("int")),
    )
    amount_expr = "if(chart = 'app_total', sum(total), try_divide(sum(total), sum(n)))"
    grouped = points.union(weekday_defaults).groupBy("chart", "label")
    return grouped.agg(*to_aliased_columns(n="sum(n)", amount=amount_expr))
