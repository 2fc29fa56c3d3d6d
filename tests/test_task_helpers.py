"""The NumPy steps that run inside tasks, against slow and obvious versions."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from panelspark.operators.neighbour_search import find_nearest_donors
from panelspark.operators.range_selection import compute_range_quartiles

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)

weighted_values = st.lists(
    st.tuples(st.floats(-1e6, 1e6) | st.sampled_from([np.nan, 1.0]), st.integers(0, 4)),
    min_size=1,
    max_size=40,
)


@hypothesis_settings
@given(weighted_values, st.booleans())
def test_quartiles_of_every_range(pairs, weighted):
    values, weights = (np.array(column) for column in zip(*pairs))
    starts, stops = np.triu_indices(len(values) + 1)
    found = compute_range_quartiles(
        values, starts, stops, weights if weighted else None
    )
    for at, (start, stop) in enumerate(zip(starts, stops)):
        frame = np.repeat(values[start:stop], weights[start:stop] if weighted else 1)
        frame = frame[~np.isnan(frame)]
        n, *quartiles = (column[at].as_py() for column in found.values())
        assert n == len(frame)
        if n:
            assert np.allclose(
                quartiles, np.quantile(frame, [0.25, 0.5, 0.75]), rtol=1e-12
            )
        else:
            assert quartiles == [None] * 3


@hypothesis_settings
@given(
    targets=st.sampled_from([1, 40, 300]),
    donors=st.sampled_from([1, 9, 700, 2500]),
    spans=st.sampled_from([(13, 32, 24, 60, 60), (3, 32, 5, 1, 1), (1, 1, 1, 1, 2)]),
    k=st.sampled_from([1, 10, 21]),
)
def test_nearest_donors(targets, donors, spans, k):
    random = np.random.default_rng([targets, donors, k])
    asking, giving = (
        random.integers(0, spans, (n, 5), dtype=np.int16) for n in (targets, donors)
    )
    squares = np.square(asking[:, None].astype(int) - giving).sum(axis=2)
    distance, index = find_nearest_donors(asking, giving, k)
    assert np.array_equal(index, np.argsort(squares, axis=1, kind="stable")[:, :k])
    assert np.array_equal(distance, np.sort(squares, axis=1)[:, :k])
