"""Exact similarity search for text windows that match an item, by weighted shingle overlap."""

from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from panelspark.llm.batches import lengths_to_offsets, run_start_mask

_SLOTS_PER_SHINGLE = 32


class ShingleBag(NamedTuple):
    """An item's distinct shingles sorted by hash, with their counts and total weights."""

    hashes: np.ndarray
    counts: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, shingles: np.ndarray, shingle_weights: np.ndarray) -> "ShingleBag":
        hashes, first_idx, counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        return cls(hashes, counts, shingle_weights[first_idx] * counts)

    def similarities(
        self, shingles: np.ndarray, shingle_weights: np.ndarray
    ) -> np.ndarray:
        """Return the weighted Jaccard similarity with each item-sized window over ``shingles``.

        Partial windows are included at both ends: the first contains only the first shingle, and
        the last contains only the last shingle.
        """
        window_size = int(self.counts.sum())
        slots = np.searchsorted(self.hashes, shingles) % len(self.hashes)
        match_pos = np.flatnonzero(self.hashes[slots] == shingles)
        match_pos = match_pos[np.argsort(slots[match_pos], kind="stable")]
        slots = slots[match_pos]
        # If the item contains a shingle n times, an occurrence counts toward the overlap only after
        # the nth previous occurrence has left the window.
        prev_idx = np.arange(len(match_pos)) - self.counts[slots]
        has_prev = (prev_idx >= 0) & (slots.take(prev_idx, mode="clip") == slots)
        prev_exit_pos = np.where(
            has_prev, match_pos.take(prev_idx, mode="clip") + window_size, 0
        )
        deltas = np.zeros(len(shingles) + window_size, np.int64)
        np.add.at(
            deltas, np.maximum(match_pos, prev_exit_pos), shingle_weights[match_pos]
        )
        deltas[match_pos + window_size] -= shingle_weights[match_pos]
        overlap = np.cumsum(deltas[:-1])
        prefix_sums = lengths_to_offsets(np.pad(shingle_weights, window_size - 1))
        return overlap / (
            prefix_sums[window_size:]
            - prefix_sums[:-window_size]
            + self.weights.sum()
            - overlap
        )


class PrefixIndex:
    """Prefix filter that hits every window whose similarity with an item is at least ``threshold``.

    Such a window contains at least that fraction of the item's weight. It is therefore enough to
    index an item's shingles, rarest first, until the remaining weight falls below that fraction.
    """

    def __init__(self, bags: Mapping[int, ShingleBag], threshold: float):
        hashes = [np.empty(0, np.uint64)]
        items = [np.empty(0, np.int64)]
        all_hashes = np.concatenate([*hashes, *(bag.hashes for bag in bags.values())])
        unique_hashes, item_counts = np.unique(all_hashes, return_counts=True)
        for item, bag in bags.items():
            order = np.argsort(
                -item_counts[np.searchsorted(unique_hashes, bag.hashes)], kind="stable"
            )
            prefix_idx = order[
                np.cumsum(bag.weights[order]) / bag.weights.sum() >= threshold
            ]
            hashes.append(bag.hashes[prefix_idx])
            items.append(np.full(len(prefix_idx), item))
        hashes = np.concatenate(hashes)
        items = np.concatenate(items)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._items = items[order]
        self._occupied = np.zeros(
            2 ** (_SLOTS_PER_SHINGLE * len(hashes)).bit_length(), bool
        )
        self._occupied[self._slots(hashes)] = True

    def _slots(self, shingles: np.ndarray) -> np.ndarray:
        return shingles.view(np.int64) & (len(self._occupied) - 1)

    def search(self, shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each item that has indexed shingles in ``shingles``, with their sorted positions.

        Items are yielded one at a time, so a shingle that is frequent in both the index and the
        query does not materialize a cross product.
        """
        positions = np.flatnonzero(self._occupied.take(self._slots(shingles)))
        positions = positions[np.argsort(shingles[positions])]
        query_hashes, query_counts = np.unique(shingles[positions], return_counts=True)
        offsets = lengths_to_offsets(query_counts)
        posting_starts = np.searchsorted(self._hashes, query_hashes)
        posting_counts = (
            np.searchsorted(self._hashes, query_hashes, side="right") - posting_starts
        )
        hits = np.arange(len(query_hashes)).repeat(posting_counts)
        items = self._items[
            np.arange(len(hits))
            + (posting_starts - lengths_to_offsets(posting_counts)[:-1])[hits]
        ]
        order = np.argsort(items)
        items, hits = items[order], hits[order]
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(items)), len(items)]
        ):
            item_positions = [
                positions[offsets[hit] : offsets[hit + 1]] for hit in hits[start:end]
            ]
            yield int(items[start]), np.sort(np.concatenate(item_positions))
