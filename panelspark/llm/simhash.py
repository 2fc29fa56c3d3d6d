"""SimHash fingerprints of sliding word windows, and an index for Hamming radius search."""

import numpy as np

from panelspark.llm.batches import lengths_to_offsets

_NUM_BLOCKS = 4
_VALUES_PER_BLOCK = 2**16
_BLOCK_OFFSETS = np.arange(_NUM_BLOCKS, dtype=np.int32) * _VALUES_PER_BLOCK


class SlidingSimHash:
    """Computes a fingerprint for every window of a word sequence from prefix sums of bit votes.

    A bit is set if the words whose hash has that bit set make up over half of the window's weight.
    """

    def __init__(self, hashes: np.ndarray, weights: np.ndarray, max_window_size: int):
        self._lane = np.min_scalar_type(max_window_size * int(weights.max(initial=1)))
        votes = np.zeros((len(hashes) + 1, 64), self._lane)
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        np.multiply(bits, weights[:, None], out=votes[1:])
        # Sum several counters per 64-bit word. Carries between lanes cancel out when the prefix
        # sums are subtracted to get a window's total.
        self._votes = np.cumsum(votes.view(np.uint64), axis=0)
        self._weights = lengths_to_offsets(weights)

    def fingerprints(self, window_size: int) -> np.ndarray:
        """Return the fingerprint of each window of ``window_size`` words, by start position."""
        votes = (self._votes[window_size:] - self._votes[:-window_size]).view(
            self._lane
        )
        half_weights = (
            (self._weights[window_size:] - self._weights[:-window_size]) >> 1
        ).astype(self._lane)
        return np.packbits(votes > half_weights[:, None]).view(np.uint64)


def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
    return (
        fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS) + _BLOCK_OFFSETS
    ).ravel()


class HammingIndex:
    """Finds every indexed fingerprint within Hamming distance ``radius`` by multi-index hashing.

    Fingerprints that differ in at most ``radius`` bits differ in at most ``radius // 4`` bits of
    one of their four blocks (Norouzi et al., 2012). Each is indexed under all such block values.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_VALUES_PER_BLOCK)) <= radius // _NUM_BLOCKS
        )
        keys = (_block_keys(fingerprints)[:, None] ^ flip_masks).ravel()
        self._entries = (np.argsort(keys) // (_NUM_BLOCKS * len(flip_masks))).astype(
            np.int32
        )
        bucket_sizes = np.bincount(keys, minlength=_NUM_BLOCKS * _VALUES_PER_BLOCK)
        self._bounds = lengths_to_offsets(bucket_sizes).astype(np.int32)
        self._occupied = bucket_sizes > 0
        self._fingerprints = fingerprints
        self._radius = radius

    def search(self, queries: np.ndarray) -> np.ndarray:
        """Return the distinct matches as rows of ``(query index, fingerprint index, distance)``."""
        keys = _block_keys(queries)
        hits = np.flatnonzero(self._occupied.take(keys))
        query_idx = hits // _NUM_BLOCKS
        cursors = self._bounds[keys[hits]]
        bucket_ends = self._bounds[keys[hits] + 1]
        matches = [np.empty((0, 3), np.int64)]
        # Read one entry per bucket in each iteration, so large buckets cost time rather than memory.
        while len(query_idx):
            candidate_idx = self._entries.take(cursors)
            distances = np.bitwise_count(
                queries.take(query_idx) ^ self._fingerprints.take(candidate_idx)
            )
            in_radius = np.flatnonzero(distances <= self._radius)
            matches.append(
                np.column_stack(
                    [
                        query_idx[in_radius],
                        candidate_idx[in_radius],
                        distances[in_radius],
                    ]
                )
            )
            active = np.flatnonzero(cursors + 1 < bucket_ends)
            query_idx = query_idx[active]
            cursors = cursors[active] + 1
            bucket_ends = bucket_ends[active]
        return np.unique(np.concatenate(matches), axis=0)
