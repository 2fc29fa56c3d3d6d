"""Approximate and randomized results stay within their error bounds of the brute-force result."""

import math
from itertools import product

import numpy as np
import pytest

from panelspark.operators.quartiles import QUARTILES
from panelspark.operators.regression import (
    build_daily_points,
    bootstrap_pooled_mood_bands,
)
from panelspark.operators.rolling_sketches import with_approx_rolling_quartiles
from panelspark.queries import exploration, exploration_sql, profiling
from panelspark.queries.common_sql import RAW_CTE
from panelspark.sources.tables import read_observations
from tests.builders import (
    START,
    Reading,
    group_by_series,
    collect_by_key,
    make_skewed_readings,
    readings,
)
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(params=["awkward_dir", "study_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_values_by_variable(data_dir: str) -> dict[str, np.ndarray]:
    grouped = run_sql(
        f"""WITH {RAW_CTE} SELECT variable, list(value ORDER BY value) FROM raw
        WHERE variable IS NOT NULL AND value IS NOT NULL GROUP BY variable""",
        data_dir,
    )
    return {
        name: np.array(values) for name, values in zip(*grouped.to_pydict().values())
    }


def is_within_rank_error(
    estimate: float, sorted_values: np.ndarray, q: float, error: float
) -> bool:
    n = len(sorted_values)
    min_rank = math.floor((q - error) * n)
    max_rank = math.ceil((q + error) * n) + 1
    return (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, n) - 1]
    )


def test_approx_quartiles(spark, data_dir):
    values = load_values_by_variable(data_dir)
    actual = profiling.approx_variable_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(product(values, (25, 50, 75)))
    for row in actual:
        assert row.n == len(values[row.variable])
        assert is_within_rank_error(
            row.estimate, values[row.variable], row.pct / 100, 0.001
        )


def test_approx_distinct_counts(spark, data_dir):
    exact = run_sql(
        f"""WITH {RAW_CTE} SELECT variable, count(*), count(DISTINCT id), count(DISTINCT time::DATE),
        count(DISTINCT value) FROM raw WHERE variable IS NOT NULL GROUP BY variable""",
        data_dir,
    )
    actual = sorted(profiling.approx_distinct_counts(spark, data_dir).collect())
    for row, expected in zip(
        actual, sorted(zip(*exact.to_pydict().values())), strict=True
    ):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05)


def test_density_curves(spark, data_dir):
    actual = (
        profiling.density_curves(spark, data_dir).toPandas().sort_values("grid_index")
    )
    eligible_values = {
        name: values
        for name, values in load_values_by_variable(data_dir).items()
        if len(set(values)) > (1 if name == "mood" else 10)
    }
    assert set(actual.variable) == set(eligible_values)
    for name, curve in actual.groupby("variable"):
        values = eligible_values[name]
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(values.min(), values.max(), 200)
        kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2)
        exact = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
        bin_width = np.ptp(values) / (10 if name == "mood" else 20)
        assert np.allclose(curve.x, grid) and np.allclose(curve.bandwidth, bandwidth)
        assert curve.density.min() >= 0
        assert np.abs(curve.density - exact).max() <= 1e-4 * exact.max()
        assert np.allclose(curve.scaled, curve.density * len(values) * bin_width)


def test_approx_rolling_quartiles(spark):
    """One long series uses sketches; another has a null gap long enough to require exact results."""
    rows = make_skewed_readings(12_000)
    rows += [
        Reading(
            -i, "gappy", START, "screen", None if 2000 < i < 4500 else float(i % 97)
        )
        for i in range(1, 7000)
    ]
    approx_df = with_approx_rolling_quartiles(readings(spark, rows), exact_rows=5000)
    actual = collect_by_key(approx_df, "seq", "frame_rows", *QUARTILES)
    assert len(actual) == len(rows)
    for series in group_by_series(rows).values():
        values = np.array([row.value for row in series], dtype=float)
        for i, row in enumerate(series):
            frame_size, *estimates = actual[row.seq]
            assert frame_size == max(5, len(series) // 10)
            frame = np.sort(values[max(0, i - frame_size + 1) : i + 1])
            frame = frame[~np.isnan(frame)]
            for estimate, q in zip(estimates, QUARTILES.values()):
                assert (estimate is None) == (len(frame) == 0)
                assert estimate is None or is_within_rank_error(
                    estimate, frame, q, 0.02
                )


def test_bootstrap_confidence_band(spark, study_dir):
    bands = exploration.daily_mood_regression_band(spark, study_dir).toArrow()
    points = (
        run_sql(exploration_sql.DAILY_MOOD_REGRESSION, study_dir).to_pandas().dropna()
    )
    assert len(bands) == 200
    for predictor, band in (
        bands.to_pandas().sort_values("grid_index").groupby("predictor")
    ):
        days = points[points.predictor == predictor]
        grid = np.linspace(days.x.min(), days.x.max(), 100)
        sample_indices = np.random.default_rng(0).integers(
            len(days), size=(20_000, len(days))
        )
        x = days.x.to_numpy()[sample_indices]
        y = days.mood_avg.to_numpy()[sample_indices]
        x_mean = x.mean(axis=1, keepdims=True)
        y_mean = y.mean(axis=1, keepdims=True)
        slopes = ((x - x_mean) * y).mean(axis=1, keepdims=True) / x.var(
            axis=1, keepdims=True
        )
        bounds = np.percentile(
            y_mean + slopes * (grid - x_mean), [0.5, 5.5, 94.5, 99.5], axis=0
        )
        assert np.allclose(band.x, grid)
        assert np.allclose(
            band.fitted, days.intercept.iloc[0] + days.slope.iloc[0] * grid
        )
        assert band.band_low.between(bounds[0], bounds[1]).all()
        assert band.band_high.between(bounds[2], bounds[3]).all()

    repartitioned = read_observations(spark, study_dir).repartition(5, "value")
    assert_same_rows(
        bootstrap_pooled_mood_bands(build_daily_points(repartitioned)), bands
    )
