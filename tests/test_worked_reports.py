"""Rollups, profiles and statistics for a tiny study, checked against hand-computed values."""

import math
from datetime import date, datetime

import pytest

from panelspark.queries import exploration, profiling
from tests.builders import make_daily_readings, write_observations

# Three Mondays and a Tuesday. All except NEXT_MON fall in ISO week 12 of their year.
MON, TUE = date(2023, 3, 20), date(2023, 3, 21)
NEXT_MON = date(2023, 3, 27)
YEAR_ON = date(2024, 3, 18)


def at(day: date, hour: int) -> datetime:
    return datetime(day.year, day.month, day.day, hour)


STUDY_ROWS = [
    (1, "a", at(MON, 9), "mood", 4),
    (2, "a", at(MON, 21), "mood", 6),
    (3, "a", at(TUE, 9), "mood", 6),
    (4, "a", at(YEAR_ON, 9), "mood", 10),
    (5, "b", at(NEXT_MON, 9), "mood", None),
    (6, "b", None, "mood", 11),
    (7, "a", at(MON, 9), "screen", 10),
    (8, "a", at(TUE, 9), "screen", 20),
    (9, "a", at(YEAR_ON, 9), "screen", 30),
    (10, "a", at(MON, 9), "appCat.game", 7),
    (11, None, at(MON, 9), "appCat.game", -3),
    (12, "b", None, "old.appCat.game", 9),
]
CATALOG_VALUES_SQL = "('mood', 'rating', 1D, 10D), ('steps', NULL, 0D, NULL), ('appCat.game', NULL, 0D, NULL)"

# Daily mood is 5, 6 and 10 at screen times of 10, 20 and 30: sxx = 200, sxy = 50, syy = 14.
# With the missing day filled with 0, mood is 5, 6, 0, 10 at game times of 4, 0, 0, 0:
# sxx = 12, sxy = -1, syy = 50.75.
CASES = {
    exploration.weekday_means: (
        "day_of_week, day_index, day_name, n, mean WHERE variable = 'mood' AND day_of_week < 4",
        [
            (1, 0, "Monday", 3, 20 / 3),
            (2, 1, "Tuesday", 1, 6),
            (3, 2, "Wednesday", 0, None),
        ],
    ),
    exploration.iso_week_means: (
        "iso_year, iso_week, n, mean, merged_mean WHERE variable = 'mood'",
        [(2023, 12, 3, 16 / 3, 6.5), (2023, 13, 0, None, None), (2024, 12, 1, 10, 6.5)],
    ),
    exploration.hourly_means: (
        "hour, n, mean WHERE variable = 'mood'",
        [(9, 3, 20 / 3), (21, 1, 6)],
    ),
    exploration.app_category_totals: (
        "place, category, total",
        [(1, "old.game", 9), (2, "game", 4)],
    ),
    exploration.top_reporter_series: (
        "reporter_rank, place, seq",
        [(1, 1, 1), (1, 2, 2), (1, 3, 3), (1, 4, 4), (2, 1, 5), (2, 2, 6)],
    ),
    exploration.participant_day_panel: (
        "id, row_count, mood_avg, activity_avg, screen_total, app_total WHERE day(obs_date) > 19",
        [
            ("a", 2, 6, None, 20, 0),
            ("a", 4, 5, None, 10, 7),
            ("b", 1, None, None, 0, 0),
        ],
    ),
    exploration.daily_usage_matrix: (
        "obs_date, game, social, mood_avg",
        [(MON, 4, 0, 5), (TUE, 0, 0, 6), (NEXT_MON, 0, 0, 0), (YEAR_ON, 0, 0, 10)],
    ),
    exploration.daily_usage_all_categories: (
        "category, total, mood_avg WHERE mood_avg < 6",
        [("game", 0, 0), ("game", 4, 5), ("old.game", 0, 0), ("old.game", 0, 5)],
    ),
    exploration.usage_mood_correlations: (
        "variable_a, variable_b, n, r",
        [
            ("mood", "appCat.game", 4, -1 / math.sqrt(12 * 50.75)),
            ("old.appCat.game", "appCat.game", 4, None),
            ("old.appCat.game", "mood", 4, None),
        ],
    ),
    exploration.daily_mood_regression: (
        "x, mood_avg, n, slope, intercept, fitted",
        [(10, 5, 3, 0.25, 2, 4.5), (20, 6, 3, 0.25, 2, 7), (30, 10, 3, 0.25, 2, 9.5)],
    ),
    exploration.participant_mood_regressions: (
        "id, predictor, n, slope, intercept, r",
        [("a", "screen", 3, 0.25, 2, 50 / math.sqrt(200 * 14))],
    ),
    exploration.mood_change_by_horizon: (
        "from_hours, n, mean_abs_change, same_class_share",
        [(12, 2, 1, 1), (120, 1, 4, 0)],
    ),
    profiling.describe_numeric: (
        "column_name, n, mean, std_dev, min_value, q1, median, q3, max_value",
        [
            ("seq", 12, 6.5, math.sqrt(13), 1, 3.75, 6.5, 9.25, 12),
            ("value", 11, 10, math.sqrt(74.8), -3, 6, 9, 10.5, 30),
        ],
    ),
    profiling.recording_extent: (
        "id, row_count, participants, variables, dates, whole_days",
        [("", 12, 2, 4, 4, 364), ("a", 8, 1, 3, 3, 364), ("b", 3, 1, 2, 1, 0)],
    ),
    profiling.variable_inventory: (
        "place, first_seq, row_count, size_rank, min_value, max_value, mean WHERE place < 4",
        [(1, 1, 6, 1, 4, 11, 7.4), (2, 7, 3, 2, 10, 30, 20), (3, 10, 2, 3, -3, 7, 2)],
    ),
    profiling.value_frequencies: (
        "place, value, n, is_mode WHERE variable = 'mood'",
        [(1, 4, 1, False), (2, 6, 2, True), (3, 10, 1, False), (4, 11, 1, False)],
    ),
    profiling.variable_robust_stats: (
        "row_count, distinct_values, median, iqr, is_discrete WHERE variable = 'mood'",
        [(6, 4, 6, 4, True)],
    ),
    profiling.variable_coverage_check: (
        "variable, status, row_count WHERE variable NOT LIKE '%game'",
        [("mood", "present", 6), ("screen", "unlisted", 3), ("steps", "absent", 0)],
    ),
    profiling.value_range_audit: (
        "variable, n, below, above, participants_affected",
        [("appCat.game", 2, 1, 0, 0), ("mood", 5, 0, 1, 1), ("steps", 0, 0, 0, 0)],
    ),
}


def assert_rows(result_df, selection: str, expected: list[tuple]) -> None:
    """Assert that the selected rows, sorted by the selected columns, match ``expected``.

    ``selection`` is a comma-separated column list with an optional WHERE clause.
    """
    select_list, _, condition = selection.partition(" WHERE ")
    columns = select_list.split(", ")
    actual = (
        result_df.filter(condition or "true").select(columns).orderBy(columns).collect()
    )
    assert [tuple(row) for row in actual] == [pytest.approx(row) for row in expected]


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory) -> str:
    data_dir = write_observations(tmp_path_factory.mktemp("tiny"), STUDY_ROWS)
    catalog_df = spark.sql(f"VALUES {CATALOG_VALUES_SQL}").toDF(
        "variable", "unit", "scale_low", "scale_high"
    )
    catalog_df.write.parquet(f"{data_dir}/variable_catalog.parquet")
    return data_dir


@pytest.mark.parametrize("query", CASES)
def test_report_matches_expected_rows(spark, tiny_dir, query):
    assert_rows(query(spark, tiny_dir), *CASES[query])


def test_correlations_exclude_duplicate_keys(spark, tmp_path):
    rows = make_daily_readings(range(12), variable="up") + make_daily_readings(
        [99], variable="up", first_seq=20
    )
    rows += make_daily_readings([50, *range(11, 0, -1)], variable="down", first_seq=30)
    rows += make_daily_readings(range(11), "other", "apart", 50) + make_daily_readings(
        range(10), variable="few", first_seq=70
    )
    assert_rows(
        profiling.variable_correlations(spark, write_observations(tmp_path, rows)),
        "variable_a, variable_b, n, r",
        [("down", "apart", 0, None), ("up", "apart", 0, None), ("up", "down", 11, -1)],
    )


def test_reports_outliers_beyond_iqr_fences(spark, tmp_path):
    """Q1 is 4 and Q3 is 6, so the 1.5 * IQR fences are 1 and 9."""
    rows = make_daily_readings([0, 1, 4, 4, 5, 5, 5, 6, 6, 6, 9, 10, 10])
    assert_rows(
        profiling.variable_outlying_values(spark, write_observations(tmp_path, rows)),
        "value, side, n",
        [(0, "low", 1), (10, "high", 2)],
    )


def test_compliance_reports_dropouts_and_deduplicates_resent_ratings(spark, tmp_path):
    rows = make_daily_readings([5, 6] + [None] * 58, "dropout") + make_daily_readings(
        [5], "dropout", first_seq=100
    )
    rows += make_daily_readings(
        [None] * 3 + [7], "late", first_seq=200
    ) + make_daily_readings([None], "mute", first_seq=300)
    rows += make_daily_readings([5] * 5, "off", first_seq=400)[::4]
    assert_rows(
        exploration.mood_rating_compliance(spark, write_observations(tmp_path, rows)),
        "id, prompts, answers, day_coverage, longest_silence_days",
        [
            ("dropout", 60, 2, 2 / 60, 58),
            ("late", 4, 1, 1 / 4, 3),
            ("mute", 1, 0, 0, 1),
            ("off", 2, 2, 2 / 5, 3),
        ],
    )
