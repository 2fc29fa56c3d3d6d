"""Small test cases with hand-computed expected values."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import array, explode, expr, lit, struct

from panelspark.functions import calendar, labels, text
from panelspark.operators.correlation import compute_column_correlations
from panelspark.operators.distributions import compute_box_plot_stats, compute_histogram
from panelspark.operators.encoding import (
    build_participant_codes,
    filter_by_indicator,
    one_hot_encode,
)
from panelspark.operators.features import (
    build_mood_features,
    with_mood_class,
    with_z_scores,
)
from panelspark.operators.hexagons import compute_hexbin_counts
from panelspark.operators.imputation import impute_from_neighbours
from panelspark.operators.outliers import (
    is_discrete,
    repair_against_recent,
    repair_against_series,
)
from panelspark.operators.selection import filter_complete_rows
from panelspark.operators.series_windows import with_trailing_stats
from panelspark.operators.variable_profiles import summarize_variables
from tests.builders import START, make_daily_readings, collect_by_key, readings


def evaluate_expression(spark, expression, data_type: str, inputs: list) -> list:
    """Evaluate ``expression`` for each input, which is cast to ``data_type`` as column ``x``."""
    input_col = explode(array(*(lit(value).cast(data_type) for value in inputs)))
    return [
        row[0]
        for row in spark.range(1)
        .select(input_col.alias("x"))
        .select(expression)
        .collect()
    ]


def collect_in_seq_order(df, column: str = "value") -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.seq)]


def test_time_of_day_buckets(spark):
    times = [f"2023-03-26 {hour:02}:30:00" for hour in (0, 2, 5, 6, 11, 12, 17, 18, 23)]
    actual = evaluate_expression(
        spark, calendar.time_of_day("x"), "timestamp_ntz", times
    )
    assert actual == [4, 4, 4, 1, 1, 2, 2, 3, 3]


def test_weekdays_and_iso_weeks(spark):
    day = calendar.day_of_week("x")
    fields = [day, calendar.day_name(day), calendar.is_weekend("x")]
    fields += calendar.iso_week_fields("x").values()
    actual = evaluate_expression(
        spark, struct(*fields), "timestamp_ntz", ["2014-12-29", "2023-01-01", None]
    )
    assert actual == [
        (1, "Monday", 0, 2015, 1),
        (7, "Sunday", 1, 2022, 52),
        (None,) * 5,
    ]


def test_elapsed_time_is_rounded_down(spark):
    start = expr("TIMESTAMP_NTZ '2023-03-25 07:00:00.5'")
    durations = struct(
        calendar.whole_days_between(start, "x"),
        calendar.whole_seconds_between(start, "x"),
    )
    actual = evaluate_expression(
        spark,
        durations,
        "timestamp_ntz",
        ["2023-03-27 07:00:00", "2023-03-25 07:00:00"],
    )
    assert actual == [(1, 2 * 86400 - 1), (0, -1)]


def test_mood_class_boundaries(spark):
    ratings = [3.99, 4 - 1e-12, 4, 6, 6 + 1e-12, 6.1, None]
    assert evaluate_expression(spark, labels.mood_class("x"), "double", ratings) == [
        0,
        1,
        1,
        1,
        1,
        2,
        None,
    ]


def test_decimal_formatting(spark):
    actual = evaluate_expression(
        spark,
        text.format_decimal("x", 2),
        "double",
        [0.125, 1.005, -2.675, -0.001, 1e12, None],
    )
    assert actual == ["0.13", "1.01", "-2.68", "0.00", "1000000000000.00", None]


def test_exactly_five_percent_distinct_values_is_not_discrete(spark):
    assert evaluate_expression(
        spark, is_discrete(lit(10), "x"), "long", [200, 201]
    ) == [False, True]
    assert evaluate_expression(spark, is_discrete(lit(9), "x"), "long", [9]) == [True]


def test_moments_and_histogram_bins(spark):
    df = readings(
        spark,
        make_daily_readings([1, 2, 4, 10])
        + make_daily_readings([3, 3, 3], variable="same", first_seq=9),
    )
    summary = collect_by_key(summarize_variables(df), "variable", "std_dev", "skewness")
    assert summary == {
        "mood": pytest.approx((4.0311, 1.4693), abs=1e-4),
        "same": (0, 0),
    }

    bins = sorted(compute_histogram(df, 3).collect())
    assert [row[2:] for row in bins[:3]] == [(1, 4, 2), (4, 7, 1), (7, 10, 1)]
    assert ([row.n for row in bins[3:]], bins[3].lo, bins[5].hi) == (
        [0, 3, 0],
        2.5,
        3.5,
    )


def test_box_plot_stats(spark):
    [stats] = compute_box_plot_stats(
        readings(spark, make_daily_readings([1, 2, 3, 4, 100])), ["id"]
    ).collect()
    assert stats == ("p", 5, 2, 3, 4, 1, 4, 1, [100])


def test_identical_points_fall_in_central_hexbin(spark):
    points_df = spark.range(4).selectExpr("1D AS x", "-2D AS y")
    [hexbin] = compute_hexbin_counts(points_df, "x", "y").collect()
    assert (hexbin.hex_x, hexbin.hex_y, hexbin.n) == (16, 8, 4)


def test_correlations_skip_incomplete_pairs_and_constants(spark):
    df = spark.sql(
        "VALUES (1, 9, 0.1), (2, 7, 0.1), (3, 5, 0.1), (4, NULL, 7) AS t(a, b, c)"
    )
    correlations = {
        row[:2]: row[2:] for row in compute_column_correlations(df).collect()
    }
    assert correlations["a", "b"] == correlations["b", "a"] == (3, pytest.approx(-1))
    assert correlations["b", "c"] == (3, None)
    assert correlations["c", "c"] == (4, 1)


def test_participant_codes_are_ordered_by_first_appearance(spark):
    rows = [
        (seq, id, None, None, None)
        for seq, id in ((4, "C"), (2, "A"), (3, "B"), (1, "B"))
    ]
    codes = collect_by_key(build_participant_codes(readings(spark, rows)), "id", "code")
    assert codes == {"B": (1,), "A": (2,), "C": (3,)}


def test_one_hot_encoding_handles_dots_in_category_names(spark):
    df = readings(
        spark,
        make_daily_readings([1, None], variable="appCat.game")
        + make_daily_readings([2], first_seq=3),
    )
    encoded_df = one_hot_encode(df, ["appCat.game", "mood"])
    assert encoded_df.columns[-2:] == ["variable_appCat.game", "variable_mood"]
    assert collect_in_seq_order(
        filter_complete_rows(filter_by_indicator(encoded_df, "appCat.game")), "seq"
    ) == [1]


def test_distance_does_not_wrap_at_month_boundary(spark):
    """By calendar-field distance, 31 March is closer to 25 March than to 1 April, one hour later."""
    rows = [
        (1, "p", datetime(2023, 3, 31, 23), "mood", None),
        (2, "p", datetime(2023, 4, 1, 0), "mood", 9),
        (3, "p", datetime(2023, 3, 25, 23), "mood", 3),
    ]
    df = readings(spark, rows)
    assert collect_in_seq_order(impute_from_neighbours(df, k=1)) == [3, 9, 3]
    assert collect_in_seq_order(
        impute_from_neighbours(df, 1, ("month", "day", "hour"))
    ) == [9, 9, 3]


@pytest.mark.parametrize(
    ("rule", "before", "after"),
    [
        (repair_against_series, [1, 6, 6, 7, 7, 7, 9], [7, 6, 6, 7, 7, 7, 9]),
        (repair_against_series, [7] * 7 + [8, 1], [7] * 7 + [8, 7]),
        (repair_against_recent, [10, 12, 11, 100, 13, 12], [10, 12, 11, 11.5, 13, 12]),
    ],
)
def test_outlier_repair(spark, rule, before, after):
    assert (
        collect_in_seq_order(rule(readings(spark, make_daily_readings(before))))
        == after
    )


def test_trailing_window_excludes_later_ties_and_rows_exactly_five_days_old(spark):
    offsets = [
        timedelta(0),
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(5),
        timedelta(5),
    ]
    rows = [
        (seq, "p", START + offset, "mood", seq)
        for seq, offset in enumerate(offsets, start=1)
    ]
    assert collect_in_seq_order(with_trailing_stats(readings(spark, rows)), "mean") == [
        1,
        1.5,
        2,
        3.5,
        4,
    ]


def test_large_outlier_causes_no_precision_loss_in_later_windows(spark):
    stats_df = with_trailing_stats(
        readings(spark, make_daily_readings([1e15] + [0.1] * 12))
    )
    assert {(row["mean"], row.std) for row in stats_df.collect() if row.seq > 5} == {
        (0.1, 0)
    }


def test_mood_features_for_one_week(spark):
    ratings_df = readings(
        spark, make_daily_readings([6, 7, 5, 8, 7, 3, 6])
    ).withColumnRenamed("time", "datetime")
    actual = [
        row[3:]
        for row in sorted(with_mood_class(build_mood_features(ratings_df)).collect())
    ]
    assert actual == [
        pytest.approx((6.5, 1.2910, 5, 7, 6, 4, 1, 0, 7, 2), abs=1e-4),
        pytest.approx((6.6, 1.1402, 8, 5, 7, 5, 1, 0, 3, 0), abs=1e-4),
        pytest.approx((6.0, 2.0000, 7, 8, 5, 6, 1, 1, 6, 1), abs=1e-4),
    ]


def test_z_scores_can_be_fitted_on_a_subset(spark):
    df = spark.range(5).selectExpr("id AS seq", "2 * id AS x", "7 AS same")
    scaled_df = with_z_scores(df, ["x", "same"], fit_on=df.filter("seq < 2"))
    assert collect_by_key(scaled_df, "seq", "z_x", "z_same") == {
        seq: (2 * seq - 1, 0) for seq in range(5)
    }
