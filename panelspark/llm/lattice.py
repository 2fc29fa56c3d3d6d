"""A unigram subword model, marginalised over all segmentations of each word."""

from itertools import pairwise
from math import exp, log1p
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from panelspark.llm.batches import run_start_mask, get_string_buffers

# Id of the empty piece, which represents the end-of-text token.
END = 0
_END_PROBABILITY = 0.002
_WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# At depths reached by fewer words than this, a step has too few edges to be worth vectorising.
_MIN_WORDS_PER_STEP = 32


class PieceModel(NamedTuple):
    """Subword pieces as bytes, with their natural log probabilities. A space marks a word start.

    Piece :data:`END` is empty. Every single byte is a piece, so every word has a segmentation.
    """

    pieces: list[bytes]
    log_probabilities: np.ndarray

    @classmethod
    def from_file(cls, path: str | Path) -> "PieceModel":
        """Load the pieces of a SentencePiece model, weighted by their scores.

        A unigram model's scores are log probabilities. A BPE model's scores are integers that only
        rank the pieces, so its weights follow Zipf's law instead. Bytes missing from the vocabulary
        get the weight of its rarest piece.
        """
        model = SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if np.array_equal(scores, scores.round()):
            weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        else:
            weights = np.exp(scores)
        pieces = (
            model.id_to_piece(i).replace(_WORD_BOUNDARY_MARKER, " ").encode()
            for i in ids
        )
        piece_weights = dict.fromkeys(
            (bytes([byte]) for byte in range(256)), weights.min()
        )
        piece_weights.update(zip(pieces, weights))
        probs = np.array(list(piece_weights.values())) / sum(piece_weights.values())
        return cls(
            [b"", *piece_weights],
            np.log([_END_PROBABILITY, *probs * (1 - _END_PROBABILITY)]),
        )


class PieceTrie:
    """A trie of a model's pieces, with traversal vectorised over all positions of many words."""

    def __init__(self, pieces: list[bytes], log_probabilities: np.ndarray):
        self.log_probabilities = log_probabilities
        transitions, piece_by_state = {}, {}
        for piece_id, piece in enumerate(pieces):
            state = 0
            for byte in piece:
                state = transitions.setdefault(state * 256 + byte, len(transitions) + 1)
            piece_by_state[state] = piece_id
        self._transitions = pd.Index(list(transitions))
        self._piece_at = np.array(
            [piece_by_state.get(state, -1) for state in range(len(transitions) + 1)]
        )

    def occurrences(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> list[np.ndarray]:
        """Return the start, length and id of every piece match within ``max_lengths[start]``."""
        matches, length = [np.empty((3, 0), np.int32)], 0
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        while len(starts):
            states = (
                self._transitions.get_indexer(states * 256 + data[starts + length]) + 1
            )
            length += 1
            pieces = self._piece_at[states]
            matched = np.flatnonzero(pieces > END)
            columns = starts[matched], np.full(len(matched), length), pieces[matched]
            matches.append(np.array(columns, np.int32))
            active = np.flatnonzero((states > 0) & (max_lengths[starts] > length))
            starts, states = starts[active], states[active]
        return list(np.concatenate(matches, axis=1))


class Lattice:
    """Segmentation lattice for a batch of words. Nodes are byte boundaries and edges are pieces."""

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, offsets = get_string_buffers(words)
        data = np.insert(data, offsets[:-1], ord(" "))
        offsets = offsets + np.arange(len(offsets))
        word_ids = np.repeat(np.arange(len(words)), np.diff(offsets))
        byte_depths = np.arange(len(data)) - offsets[word_ids]
        starts, lengths, pieces = trie.occurrences(
            data, np.diff(offsets)[word_ids] - byte_depths
        )

        # Each step covers edges of equal depth and length, which never share a source or target.
        edge_depths = byte_depths[starts].astype(
            np.min_scalar_type(byte_depths.max(initial=0))
        )
        order = np.argsort(edge_depths, kind="stable")
        starts = starts[order]
        lengths = lengths[order]
        self._pieces = pieces[order]
        n_vectorised_depths = np.count_nonzero(
            np.bincount(byte_depths) >= _MIN_WORDS_PER_STEP
        )
        n_shallow = np.searchsorted(edge_depths[order], n_vectorised_depths)
        step_starts = np.flatnonzero(
            (run_start_mask(edge_depths[order]) | run_start_mask(lengths))[:n_shallow]
        )
        self._steps = [slice(*bounds) for bounds in pairwise([*step_starts, n_shallow])]
        self._deep = slice(n_shallow, None)
        self._words = word_ids[starts]
        self._sources = starts + self._words
        self._targets = self._sources + lengths
        self._weights = trie.log_probabilities[self._pieces]
        self._n_pieces = len(trie.log_probabilities)
        self._n_nodes = len(data) + len(words)
        self._last_nodes = offsets[1:] + np.arange(len(words))

        self._forward = np.full(self._n_nodes, -np.inf)
        self._forward[offsets[:-1] + np.arange(len(words))] = 0
        for step in self._steps:
            self._advance(self._forward, self._sources, self._targets, step)
        self._advance_deep(self._forward, self._sources, self._targets, 1)

    def _advance(
        self, scores: np.ndarray, sources: np.ndarray, targets: np.ndarray, step: slice
    ):
        incoming = scores[sources[step]] + self._weights[step]
        scores[targets[step]] = np.logaddexp(scores[targets[step]], incoming)

    def _advance_deep(
        self,
        scores: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        direction: int,
    ):
        """Process the deep edges of the longest words in a scalar loop, forwards or backwards."""
        edges = (
            memoryview(column[self._deep][::direction])
            for column in (sources, targets, self._weights)
        )
        scores_view = memoryview(scores)
        for source, target, weight in zip(*edges):
            low = scores_view[target]
            high = scores_view[source] + weight
            if low > high:
                low, high = high, low
            scores_view[target] = high + log1p(exp(low - high))

    def log_likelihoods(self) -> np.ndarray:
        """Return the natural log of each word's probability, summed over its segmentations."""
        return self._forward[self._last_nodes]

    def expected_pieces(self, word_counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts by forward-backward, weighted by ``word_counts``."""
        backward = np.full(self._n_nodes, -np.inf)
        backward[self._last_nodes] = -self.log_likelihoods()
        self._advance_deep(backward, self._targets, self._sources, -1)
        for step in reversed(self._steps):
            self._advance(backward, self._targets, self._sources, step)
        posteriors = np.exp(
            self._forward[self._sources] + self._weights + backward[self._targets]
        )
        return np.bincount(
            self._pieces, posteriors * word_counts[self._words], self._n_pieces
        )
