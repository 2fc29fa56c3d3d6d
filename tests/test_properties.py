"""Property-based tests. Small id, time and value domains make ties and duplicates common."""

from datetime import timedelta

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from panelspark.operators.audits import find_duplicate_keys
from panelspark.operators.distributions import compute_distribution_profile
from panelspark.operators.outliers import repair_outliers
from panelspark.operators.variable_profiles import summarize_variables
from panelspark.plans.cleaning import impute_and_repair, impute_missing_values
from tests.builders import (
    START,
    Reading,
    group_by_series,
    collect_by_key,
    readings,
    non_null_values,
)
from tests.comparison import assert_same_entries

reading_fields = st.tuples(
    st.sampled_from(["a", "A", "a "]),
    st.integers(0, 5).map(lambda step: START + timedelta(hours=31 * step)),
    st.sampled_from(["mood", "screen"]),
    st.none()
    | st.sampled_from([1.0, 2.0])
    | st.floats(-1e6, 1e6).map(lambda x: round(x, 3)),
)
reading_lists = st.lists(reading_fields, min_size=30, max_size=80).map(
    lambda rows: [Reading(seq, *row) for seq, row in enumerate(rows)]
)
few_examples_settings = settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)


@few_examples_settings
@given(reading_lists)
def test_cleaning_preserves_rows_and_ranges_regardless_of_order_and_partitioning(
    spark, rows
):
    imputed_df = impute_missing_values(readings(spark, rows))
    imputed_by_seq = collect_by_key(imputed_df, "seq", "value")
    assert all(
        imputed_by_seq[row.seq] == (row.value,) for row in rows if row.value is not None
    )

    cleaned_by_seq = collect_by_key(repair_outliers(imputed_df), "seq", "value")
    assert len(cleaned_by_seq) == len(rows)
    for series in group_by_series(rows).values():
        observed = non_null_values(series)
        for (value,) in (cleaned_by_seq[row.seq] for row in series):
            assert (value is None) == (not observed)
            assert (
                value is None or min(observed) - 1e-9 <= value <= max(observed) + 1e-9
            )

    reordered_df = readings(spark, reversed(rows)).repartition(3)
    assert_same_entries(
        collect_by_key(impute_and_repair(reordered_df), "seq", "value"), cleaned_by_seq
    )


@few_examples_settings
@given(reading_lists)
def test_bin_counts_sum_to_non_null_count(spark, rows):
    df = readings(spark, rows)
    bins = compute_distribution_profile(df, summarize_variables(df)).collect()
    assert sum(row.n for row in bins) == len(non_null_values(rows))


@few_examples_settings
@given(reading_lists)
def test_duplicate_keys_report_distinct_value_counts(spark, rows):
    values_by_key = {}
    for row in rows:
        values_by_key.setdefault(row[1:4], []).append(row.value)
    expected = {
        key: len(set(values))
        for key, values in values_by_key.items()
        if len(values) > 1
    }
    duplicates = find_duplicate_keys(readings(spark, rows)).collect()
    assert {row[:3]: row.distinct_values for row in duplicates} == expected
