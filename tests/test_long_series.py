"""Operators match a brute-force reference whether a series fits in one task or has to be split."""

import statistics
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, concat_ws, lit, spark_partition_id

from panelspark.operators.distributions import compute_histogram
from panelspark.operators.imputation import impute_from_neighbours
from panelspark.operators.neighbours import find_nearest_readings
from panelspark.operators.ordering import (
    with_global_row_number,
    with_group_row_number,
    with_running_total,
)
from panelspark.operators.quartiles import (
    QUARTILES,
    compute_group_quartiles,
    with_group_quartiles,
)
from panelspark.operators.rolling_quartiles import with_rolling_quartiles
from panelspark.operators.series_windows import with_shifted_values, with_trailing_stats
from panelspark.operators.skew import LookupTable, join_lookup, split_by_group_size
from panelspark.study import SERIES_KEYS, TIME_ORDER
from tests.builders import (
    group_by_series,
    make_daily_readings,
    collect_by_key,
    make_skewed_readings,
    readings,
    non_null_values,
)
from tests.comparison import assert_same_entries, assert_same_rows

ROWS = make_skewed_readings(800)


@pytest.fixture(params=[None, 20], ids=["whole", "split"])
def table(request, spark, limits):
    limits(group_rows=request.param)
    return readings(spark, ROWS)


def compute_quartiles(values: list[float]) -> tuple:
    return (
        tuple(np.quantile(values, [0.25, 0.5, 0.75])) if values else (None, None, None)
    )


def sort_by_distance(target, series) -> list:
    def sort_key(donor):
        field_pairs = zip(target.time.timetuple()[1:6], donor.time.timetuple()[1:6])
        return sum((a - b) ** 2 for a, b in field_pairs), donor.seq

    return sorted((row for row in series if row.value is not None), key=sort_key)


def test_split_by_group_size_isolates_oversized_groups(spark, limits):
    limits(group_rows=100)
    small_groups_df, large_groups_df = split_by_group_size(
        readings(spark, ROWS), SERIES_KEYS
    )
    sizes = {key: len(series) for key, series in group_by_series(ROWS).items()}
    assert large_groups_df.count() == sum(size for size in sizes.values() if size > 100)
    assert small_groups_df.count() == sum(
        size for size in sizes.values() if size <= 100
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_is_salted_when_lookup_is_too_large_to_broadcast(spark, limits, how):
    limits(group_rows=20, broadcast_bytes=0)
    readings_df = readings(spark, ROWS)
    lookup_df = spark.sql(
        "VALUES ('pool', 1), ('pool', 2), ('p7', 3), ('nobody', 4) AS t(id, note)"
    )
    joined_df = join_lookup(readings_df, lookup_df, ["id"], how)
    assert "_salt" in joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(joined_df, readings_df.join(lookup_df, "id", how))


def test_long_constant_series_join_is_spread_across_partitions(
    spark, limits, monkeypatch
):
    limits(group_rows=20, broadcast_bytes=0)
    original_join = LookupTable.join
    max_partition_fractions = []

    def join_and_record_skew(lookup: LookupTable, df, how: str = "left"):
        joined_df = original_join(lookup, df, how)
        partition_sizes = dict(
            joined_df.groupBy(spark_partition_id()).count().collect()
        )
        max_partition_fractions.append(max(partition_sizes.values(), default=0) / 600)
        return joined_df

    monkeypatch.setattr(LookupTable, "join", join_and_record_skew)
    calls_df = readings(spark, make_daily_readings([1] * 600, variable="call"))
    assert compute_group_quartiles(calls_df, SERIES_KEYS).collect() == [
        ("p", "call", 600, 1, 1, 1)
    ]
    assert [row.n for row in compute_histogram(calls_df, 2).collect()] == [0, 600]
    assert 0 < max(max_partition_fractions) < 0.5


def test_global_row_numbers(table):
    sorted_rows = sorted(ROWS, key=lambda row: (row.time, row.seq))
    expected = {
        row.seq: (row_number, len(ROWS))
        for row_number, row in enumerate(sorted_rows, start=1)
    }
    assert (
        collect_by_key(
            with_global_row_number(table, TIME_ORDER, total="n"), "seq", "place", "n"
        )
        == expected
    )


def test_group_row_numbers_and_running_totals(table):
    expected = {
        row.seq: (i + 1, sum(earlier.seq for earlier in series[: i + 1]))
        for series in group_by_series(ROWS).values()
        for i, row in enumerate(series)
    }
    numbered_df = with_group_row_number(table, SERIES_KEYS, TIME_ORDER)
    totals_df = with_running_total(numbered_df, SERIES_KEYS, TIME_ORDER, "seq", "total")
    assert collect_by_key(totals_df, "seq", "place", "total") == expected


def test_series_quartiles(table):
    values_by_series = {
        "/".join(key): non_null_values(rows)
        for key, rows in group_by_series(ROWS).items()
    }
    result_df = compute_group_quartiles(table, SERIES_KEYS).withColumn(
        "key", concat_ws("/", *SERIES_KEYS)
    )
    expected = {
        key: (len(values), *compute_quartiles(values))
        for key, values in values_by_series.items()
        if values
    }
    assert_same_entries(collect_by_key(result_df, "key", "n", *QUARTILES), expected)

    expected_by_row = {
        row.seq: compute_quartiles(values_by_series[f"{row.id}/{row.variable}"])
        for row in ROWS
    }
    assert_same_entries(
        collect_by_key(with_group_quartiles(table, SERIES_KEYS), "seq", *QUARTILES),
        expected_by_row,
    )


def test_quartiles_when_all_values_fall_in_one_bucket(spark, limits):
    limits(group_rows=20)
    single_bucket_df = spark.range(501).selectExpr(
        "'a' AS key", "1e12 + id * id AS value"
    )
    actual = collect_by_key(
        compute_group_quartiles(single_bucket_df, ["key"]), "key", *QUARTILES
    )
    assert actual == {"a": (1e12 + 125**2, 1e12 + 250**2, 1e12 + 375**2)}


def test_lags_and_leads(table):
    shifts = {"before": 1, "long_before": 25, "after": -1}
    expected = {
        row.seq: tuple(
            series[i - shift].value if 0 <= i - shift < len(series) else None
            for shift in shifts.values()
        )
        for series in group_by_series(ROWS).values()
        for i, row in enumerate(series)
    }
    assert (
        collect_by_key(with_shifted_values(table, shifts), "seq", *shifts) == expected
    )


def test_trailing_stats(table):
    expected = {}
    for series in group_by_series(ROWS).values():
        for i, row in enumerate(series):
            frame = non_null_values(
                r for r in series[: i + 1] if row.time - r.time < timedelta(days=5)
            )
            mean = statistics.fmean(frame) if frame else None
            expected[row.seq] = (
                len(frame),
                mean,
                np.std(frame, ddof=1) if frame[1:] else None,
            )
    assert_same_entries(
        collect_by_key(with_trailing_stats(table), "seq", "n", "mean", "std"), expected
    )


@pytest.mark.parametrize("group_rows", [None, 20], ids=["whole", "split"])
def test_rolling_quartiles(spark, limits, group_rows):
    """The longest series spans several Arrow batches, and its window frames span several chunks."""
    limits(group_rows=group_rows)
    rows, expected = make_skewed_readings(12_345), {}
    for series in group_by_series(rows).values():
        frame_size = max(5, len(series) // 10)
        for i, row in enumerate(series):
            frame = non_null_values(series[max(0, i - frame_size + 1) : i + 1])
            expected[row.seq] = (frame_size, len(frame), *compute_quartiles(frame))
    result_df = with_rolling_quartiles(readings(spark, rows))
    assert_same_entries(
        collect_by_key(result_df, "seq", "frame_rows", "n", *QUARTILES), expected
    )


@pytest.mark.parametrize("group_rows", [None, 90, 20], ids=["whole", "dealt", "tiled"])
def test_imputes_missing_values_from_neighbours(spark, limits, group_rows):
    limits(group_rows=group_rows)
    expected = {row.seq: (row.value, False, 0) for row in ROWS}
    for series in group_by_series(ROWS).values():
        for missing_row in (row for row in series if row.value is None):
            donor_values = non_null_values(sort_by_distance(missing_row, series)[:10])
            expected[missing_row.seq] = (
                statistics.fmean(donor_values) if donor_values else None,
                True,
                len(donor_values),
            )
    imputed_df = impute_from_neighbours(readings(spark, ROWS))
    assert_same_entries(
        collect_by_key(imputed_df, "seq", "value", "was_missing", "donors"), expected
    )


def test_finds_nearest_neighbours_for_every_row(table):
    expected = {
        row.seq: ([donor.seq for donor in sort_by_distance(row, series)[:7]],)
        for series in group_by_series(ROWS).values()
        for row in series
    }
    result_df = find_nearest_readings(table, lit(True), 7).withColumn(
        "chosen", col("neighbours.seq")
    )
    assert collect_by_key(result_df, "seq", "chosen") == expected
