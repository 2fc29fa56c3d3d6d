"""Task-local search of one slice of documents for matches to one block of benchmark items."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelspark.llm.batches import (
    Words,
    lengths_to_offsets,
    concatenate_lists,
    run_start_mask,
    compute_shingle_hashes,
)
from panelspark.llm.shingle_index import PrefixIndex, ShingleBag
from panelspark.llm.simhash import HammingIndex, SlidingSimHash

_WINDOWS_PER_STEP = 2**14


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a passage to a benchmark item.

    A match is a window of the item's length in words, truncated at document boundaries, whose
    weighted Jaccard similarity with the item is at least ``threshold``. Shingles have ``width``
    words and are weighted by character count times frequency. Items with fewer words are too short
    to identify a text and are skipped.

    By default every match is found. Setting ``radius`` also requires a window whose SimHash is
    within that Hamming distance of an equally long window of the item, which can miss edited
    copies. These window sizes are item lengths rounded down to a geometric sequence with ratio
    ``size_step``, so that a few sizes cover all items; a ratio of 1 disables rounding.
    """

    width: int = 5
    threshold: float = 0.8
    radius: int | None = None
    size_step: float = 1.25

    def window_size(self, n_words: int) -> int:
        """Return the SimHash window size for an item of ``n_words`` words."""
        size = self.width
        while (next_size := max(size + 1, int(size * self.size_step))) <= n_words:
            size = next_size
        return size


class _Passages(NamedTuple):
    """Texts tokenised into lowercase alphanumeric words, each stored as a hash and a length."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Passages":
        raw_tokens = Words.of_texts(texts)
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(raw_tokens.vocabulary), r"[^\pL\pM\pN]+", " "
        )
        words = Words.of_texts(normalised)
        indices_by_token = pa.ListArray.from_arrays(
            words.bounds, np.arange(len(words.codes), dtype=np.int32)
        )
        indices_by_text = concatenate_lists(
            indices_by_token, raw_tokens.codes, raw_tokens.bounds
        )
        indices = indices_by_text.values.to_numpy()
        lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        return cls(
            words.hashes()[indices],
            lengths[indices],
            indices_by_text.offsets.to_numpy(),
        )

    def simhash(self, start: int, stop: int, max_window_size: int) -> SlidingSimHash:
        """Build a sliding SimHash, giving common short words (up to 3 characters) 1/3 weight."""
        weights = np.where(self.lengths[start:stop] > 3, np.uint8(3), np.uint8(1))
        return SlidingSimHash(self.hashes[start:stop], weights, max_window_size)

    def shingles(
        self, start: int, stop: int, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and character count of each shingle."""
        offsets = lengths_to_offsets(self.lengths[start:stop])
        return (
            compute_shingle_hashes(self.hashes[start:stop], width),
            offsets[width:] - offsets[:-width],
        )


class _CandidateRange(NamedTuple):
    """Inclusive range of word positions where a match may start, possibly before the text does."""

    text: int
    item: int
    first: int
    last: int


class PassageIndex:
    """An index of benchmark items that texts are searched against."""

    def __init__(self, texts: Sequence[str], matching: MatchConfig):
        self._items = _Passages.of(pa.array(texts, pa.string()))
        self._matching = matching
        self._n_words = np.diff(self._items.bounds)
        self._bags = {
            item: ShingleBag.of(*self._items.shingles(start, stop, matching.width))
            for item, (start, stop) in enumerate(pairwise(self._items.bounds))
            if stop - start >= matching.width
        }
        if matching.radius is None:
            self._prefixes = PrefixIndex(self._bags, matching.threshold)
        else:
            self._indexes = self._fingerprint_indexes()

    def _fingerprint_indexes(
        self,
    ) -> dict[int, tuple[HammingIndex, np.ndarray, np.ndarray]]:
        entries_by_size, indexes = defaultdict(list), {}
        for item in self._bags:
            size = self._matching.window_size(self._n_words[item])
            simhash = self._items.simhash(*self._items.bounds[item : item + 2], size)
            fingerprints = simhash.fingerprints(size)
            entries_by_size[size].append(
                (
                    fingerprints,
                    np.full(len(fingerprints), item),
                    np.arange(len(fingerprints)),
                )
            )
        for size, entries in entries_by_size.items():
            fingerprints, items, offsets = map(np.concatenate, zip(*entries))
            indexes[size] = (
                HammingIndex(fingerprints, self._matching.radius),
                items,
                offsets,
            )
        return indexes

    def _by_fingerprint(self, passages: _Passages) -> Iterator[_CandidateRange]:
        """Yield candidates with a fingerprint within the Hamming radius, nearest first."""
        max_size = max(self._indexes, default=1)
        matches = [np.empty((0, 4), np.int64)]
        for chunk_start in range(0, len(passages.hashes), _WINDOWS_PER_STEP):
            simhash = passages.simhash(
                chunk_start, chunk_start + _WINDOWS_PER_STEP + max_size, max_size
            )
            for size, (index, items, offsets) in self._indexes.items():
                positions, entry, distance = index.search(
                    simhash.fingerprints(size)[:_WINDOWS_PER_STEP]
                ).T
                text_ids = (
                    np.searchsorted(
                        passages.bounds, chunk_start + positions, side="right"
                    )
                    - 1
                )
                rows = np.column_stack(
                    [
                        distance,
                        text_ids,
                        items[entry],
                        chunk_start + positions - offsets[entry],
                    ]
                )
                matches.append(
                    rows[
                        chunk_start + positions + size <= passages.bounds[text_ids + 1]
                    ]
                )
        for _, text_id, item, start in np.unique(
            np.concatenate(matches), axis=0
        ).tolist():
            yield _CandidateRange(text_id, item, start, start)

    def _by_shingle(self, passages: _Passages) -> Iterator[_CandidateRange]:
        """Yield all candidates whose window contains an indexed shingle, merging nearby ranges."""
        width = self._matching.width
        for chunk_start in range(0, len(passages.hashes), _WINDOWS_PER_STEP):
            word_hashes = passages.hashes[
                chunk_start : chunk_start + _WINDOWS_PER_STEP + width - 1
            ]
            for item, positions in self._prefixes.search(
                compute_shingle_hashes(word_hashes, width)
            ):
                positions = chunk_start + positions
                n_words = int(self._n_words[item])
                text_ids = np.searchsorted(passages.bounds, positions, side="right") - 1
                in_bounds = positions + width <= passages.bounds[text_ids + 1]
                positions = positions[in_bounds]
                text_ids = text_ids[in_bounds]
                is_range_start = run_start_mask(text_ids)
                is_range_start[1:] |= np.diff(positions) > n_words
                for begin, end in pairwise(
                    [*np.flatnonzero(is_range_start), len(positions)]
                ):
                    earliest = int(positions[begin]) + width - n_words
                    yield _CandidateRange(
                        int(text_ids[begin]), item, earliest, int(positions[end - 1])
                    )

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, float]]:
        """Yield each item's best match in each text, as ``(text, item, first word, similarity)``."""
        passages = _Passages.of(texts)
        width = self._matching.width
        find_candidates = (
            self._by_shingle if self._matching.radius is None else self._by_fingerprint
        )
        best_matches = defaultdict(lambda: (0.0, 0))
        for text_id, item, first, last in find_candidates(passages):
            if best_matches[text_id, item][0] == 1:
                continue
            text_start, text_end = passages.bounds[text_id : text_id + 2].tolist()
            n_words = int(self._n_words[item])
            start = max(first, text_start)
            stop = min(last + n_words, text_end)
            similarities = self._bags[item].similarities(
                *passages.shingles(start, stop, width)
            )
            origin = start + width - n_words
            similarities = similarities[first - origin : last - origin + 1]
            best_offset = int(similarities.argmax())
            if similarities[best_offset] > best_matches[text_id, item][0]:
                best_matches[text_id, item] = float(similarities[best_offset]), max(
                    first + best_offset - text_start, 0
                )
        for (text_id, item), (similarity, start) in best_matches.items():
            if similarity >= self._matching.threshold:
                yield text_id, item, start, similarity
