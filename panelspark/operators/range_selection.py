"""Quartiles of many ranges of one array at once, for use inside a task."""

import numpy as np
import pyarrow as pa

from panelspark.operators.quartiles import QUARTILES

RANGE_QUARTILES_SCHEMA = "n bigint, q1 double, median double, q3 double"


def compute_range_quartiles(
    values: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    weights: np.ndarray | None = None,
) -> dict[str, pa.Array]:
    """``n`` and the quartiles of each ``values[start:stop]``, skipping NaN.

    A value with a whole-number weight counts that many times.
    """
    missing = np.isnan(values)
    before = _prefix_sums(
        ~missing if weights is None else np.where(missing, 0, weights)
    )
    n = before[stops] - before[starts]
    filled = n > 0

    position = np.outer(list(QUARTILES.values()), n[filled] - 1)
    ranks = np.stack([np.floor(position), np.ceil(position)]).astype(np.int64)
    lower, upper = _select_kth_in_ranges(
        values, weights, starts[filled], stops[filled], ranks
    )
    quartiles = np.zeros((len(QUARTILES), len(n)))
    quartiles[:, filled] = lower + (upper - lower) * (position - ranks[0])
    columns = {
        name: pa.array(row, mask=~filled) for name, row in zip(QUARTILES, quartiles)
    }
    return {"n": pa.array(n), **columns}


def _prefix_sums(amounts: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(amounts) + 1, dtype=np.int64)
    np.cumsum(amounts, out=sums[1:])
    return sums


def _select_kth_in_ranges(
    values: np.ndarray,
    weights: np.ndarray | None,
    starts: np.ndarray,
    stops: np.ndarray,
    ranks: np.ndarray,
) -> np.ndarray:
    """The value of each zero-based rank within its range.

    This is the descent through a wavelet matrix. The values are partitioned, keeping their order,
    by one bit of their sorted position after another, and every range follows the side that holds
    its rank. The cost per range is logarithmic, whatever its length.
    """
    order = np.argsort(values)
    codes = np.empty(len(values), dtype=np.int64)
    codes[order] = np.arange(len(values))
    weight_of = None if weights is None else weights[order]
    starts = np.broadcast_to(starts, ranks.shape)
    stops = np.broadcast_to(stops, ranks.shape)
    for bit in reversed(range((len(values) - 1).bit_length())):
        is_low = codes & (1 << bit) == 0
        lows = _prefix_sums(is_low)
        low_starts, low_stops = lows[starts], lows[stops]
        if weight_of is None:
            below = low_stops - low_starts
        else:
            low_weight = _prefix_sums(weight_of[codes] * is_low)
            below = low_weight[stops] - low_weight[starts]
        goes_high = ranks >= below
        ranks = ranks - below * goes_high
        starts = np.where(goes_high, lows[-1] + starts - low_starts, low_starts)
        stops = np.where(goes_high, lows[-1] + stops - low_stops, low_stops)
        codes = np.concatenate([codes[is_low], codes[~is_low]])
    return values[order[codes[starts]]]
