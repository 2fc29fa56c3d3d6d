"""Task-local NumPy/Arrow steps of the nearest-neighbour join, run on groups of bounded size."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Block size along each datetime axis; a tile is a union of blocks. There are at most 6,400 blocks of
# at most 6,912 points, which bounds both the tiles per series and the distinct points per block.
BLOCK_SIZES = {"_month": 4, "_day": 8, "_hour": 6, "_minute": 6, "_second": 6}
AXES = tuple(BLOCK_SIZES)
BLOCK_COLUMNS = tuple(f"{axis}_block" for axis in AXES)

# Larger than any possible squared distance over the datetime axes.
UNBOUNDED_RADIUS = 2**20

NEIGHBOURS_FIELD = "neighbours array<struct<distance: int, seq: bigint, value: double>>"

# Donors are split into k-d tree leaves only when there are enough targets to amortise the cost.
_MAX_DONORS_PER_LEAF = 256
_MIN_TARGETS_FOR_SPLIT = 128
_DISTANCES_PER_CHUNK = 2**16


def _to_matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in columns])


def _search_within_radius(points: pa.Table, group_offsets: np.ndarray, k: int) -> tuple:
    """Return the target rows, nearest donor indices, squared distances and within-``_radius`` mask."""
    coords = _to_matrix(points, AXES).astype(np.int16)
    target_idx = np.flatnonzero(points["_is_target"].to_numpy())
    donor_idx = np.flatnonzero(points["_is_donor"].to_numpy())
    neighbour_idx = np.zeros((len(target_idx), k), dtype=np.int64)
    distances = np.full((len(target_idx), k), UNBOUNDED_RADIUS + 1, dtype=np.int32)
    groups = zip(
        pairwise(target_idx.searchsorted(group_offsets)),
        pairwise(donor_idx.searchsorted(group_offsets)),
    )
    for (start, stop), (donor_start, donor_stop) in groups:
        group_donors = donor_idx[donor_start:donor_stop]
        if start < stop and len(group_donors):
            sq_distances, local_idx = find_nearest_donors(
                coords[target_idx[start:stop]], coords[group_donors], k
            )
            distances[start:stop, : len(group_donors)] = sq_distances
            neighbour_idx[start:stop, : len(group_donors)] = group_donors[local_idx]

    targets = points.take(target_idx)
    return (
        targets,
        neighbour_idx,
        distances,
        distances <= targets["_radius"].to_numpy()[:, None],
    )


def lent_donors(points: pa.Table, group_offsets: np.ndarray, k: int) -> pa.Table:
    """Return the donors selected as neighbours, once per ``_home`` tile whose targets select them."""
    targets, neighbour_idx, _, in_radius = _search_within_radius(
        points, group_offsets, k
    )
    pair_keys = (
        targets["_home"].to_numpy().astype(np.int64)[:, None] * len(points)
        + neighbour_idx
    )
    home_tiles, donor_idx = np.divmod(np.unique(pair_keys[in_radius]), len(points))
    home_field_idx = points.schema.get_field_index("_home")
    return points.take(donor_idx).set_column(
        home_field_idx, "_home", pa.array(home_tiles.astype(np.int32))
    )


def with_neighbours(points: pa.Table, group_offsets: np.ndarray, k: int) -> pa.Table:
    """Return the target rows with a ``neighbours`` column. Each group must be sorted by ``seq``."""
    targets, neighbour_idx, distances, in_radius = _search_within_radius(
        points, group_offsets, k
    )
    donor_fields = [
        points[name].combine_chunks().take(neighbour_idx[in_radius])
        for name in ("seq", "value")
    ]
    entries = pa.StructArray.from_arrays(
        [distances[in_radius], *donor_fields], ["distance", "seq", "value"]
    )
    list_offsets = np.concatenate([[0], np.cumsum(in_radius.sum(axis=1))]).astype(
        np.int32
    )
    return targets.append_column(
        "neighbours", pa.ListArray.from_arrays(list_offsets, entries)
    )


def find_nearest_donors(
    targets: np.ndarray, donors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared distances and indices of each target's ``k`` nearest donors.

    Ties go to the lower index. A donor's score is ``squared distance * num_donors + index``, an
    integer that a double represents exactly. Expanding the square lets a single matrix product
    compute a whole chunk of scores.
    """
    num_donors = len(donors)
    k = min(k, num_donors)
    target_terms = np.column_stack(
        [targets, np.square(targets).sum(axis=1), np.ones(len(targets))]
    )
    donor_bias = np.square(donors).sum(axis=1) * num_donors + np.arange(num_donors)
    donor_terms = np.column_stack(
        [donors * (-2.0 * num_donors), np.full(num_donors, num_donors), donor_bias]
    )
    best_scores = np.full((len(targets), k), np.inf)

    def update_top_k(target_idx: np.ndarray, donor_idx: np.ndarray) -> None:
        candidates = donor_terms[donor_idx].T
        chunk_size = max(1, _DISTANCES_PER_CHUNK // len(donor_idx))
        for start in range(0, len(target_idx), chunk_size):
            chunk = target_idx[start : start + chunk_size]
            scores = np.hstack([best_scores[chunk], target_terms[chunk] @ candidates])
            scores.partition(k - 1, axis=1)
            best_scores[chunk] = scores[:, :k]

    if len(targets) < _MIN_TARGETS_FOR_SPLIT:
        update_top_k(np.arange(len(targets)), np.arange(num_donors))
    else:
        all_points = np.vstack([donors, targets])
        cells = _kd_partition(
            all_points,
            np.arange(len(all_points)) < num_donors,
            _MAX_DONORS_PER_LEAF,
            fewest=1,
        )
        leaves = [
            (cell[cell >= num_donors] - num_donors, cell[cell < num_donors])
            for cell in cells
        ]
        # A leaf exceeds capacity only if its donors are all at one point, where the lowest indices win.
        leaves = [
            (leaf_targets, leaf_donors[: max(k, _MAX_DONORS_PER_LEAF)])
            for leaf_targets, leaf_donors in leaves
        ]
        for leaf_targets, leaf_donors in leaves:
            update_top_k(leaf_targets, leaf_donors)
        targets_by_axis = np.ascontiguousarray(targets.T)
        for leaf_targets, leaf_donors in leaves:
            low = donors[leaf_donors].min(axis=0)[:, None]
            high = donors[leaf_donors].max(axis=0)[:, None]
            bbox_distance = np.square(
                targets_by_axis - targets_by_axis.clip(low, high)
            ).sum(axis=0, dtype=np.int16)
            needs_search = bbox_distance * float(num_donors) <= best_scores[:, -1]
            needs_search[leaf_targets] = False
            update_top_k(np.flatnonzero(needs_search), leaf_donors)
    return np.divmod(np.sort(best_scores, axis=1).astype(np.int64), num_donors)


def with_tiles(
    blocks: pa.Table, group_offsets: np.ndarray, capacity: int, k: int
) -> pa.Table:
    """Assign a ``_tile`` to each block of each series. Every tile has at least ``k`` donors."""
    block_origins = _to_matrix(blocks, BLOCK_COLUMNS) * list(BLOCK_SIZES.values())
    donor_counts = blocks["_donors"].to_numpy()
    tile_ids = np.zeros(len(blocks), dtype=np.int32)
    for start, stop in pairwise(group_offsets):
        for tile_id, cell in enumerate(
            _kd_partition(
                block_origins[start:stop], donor_counts[start:stop], capacity, k
            )
        ):
            tile_ids[start + cell] = tile_id
    return blocks.append_column("_tile", pa.array(tile_ids))


def _kd_partition(
    points: np.ndarray, donor_counts: np.ndarray, capacity: int, fewest: int
) -> list[np.ndarray]:
    """Partition points into cells of at most ``capacity`` donors, where possible.

    As in a k-d tree, each split is at the donor-weighted median of the widest splittable axis. A
    split is made only if both sides keep at least ``fewest`` donors.
    """
    cells, stack = [], [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        coords = points[indices]
        weights = donor_counts[indices]
        total = weights.sum()
        axes = (
            np.argsort(-np.ptp(coords[weights > 0], axis=0)) if total > capacity else ()
        )
        for axis in axes:
            cum_weights = np.cumsum(np.bincount(coords[:, axis], weights=weights))
            split = np.argmin(np.abs(cum_weights - total / 2))
            if min(cum_weights[split], total - cum_weights[split]) >= fewest:
                stack += [
                    indices[coords[:, axis] <= split],
                    indices[coords[:, axis] > split],
                ]
                break
        else:
            cells.append(indices)
    return cells
