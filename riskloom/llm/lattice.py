"""Subword segmentation lattices and the forward-backward algorithm, vectorised over words with NumPy."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from riskloom.llm.batches import flatten_bytes, positions_within_groups

_NONE = -1


class PieceTrie(NamedTuple):
    """A byte trie over a vocabulary, stored as a hash index for vectorised traversal.

    Attributes:
        arcs: The incoming transition of each non-root node, packed as ``parent << 8 | byte``.
        piece_at: The id of the piece that ends at each node, or ``_NONE`` for non-terminal nodes.
    """

    arcs: pd.Index
    piece_at: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> "PieceTrie":
        """Build a trie from ``pieces``, using each piece's index as its id."""
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        piece_at = np.full(len(children) + 1, _NONE)
        piece_at[terminal_nodes] = np.arange(len(pieces))
        return cls(pd.Index(list(children)), piece_at)

    def matches(self, data: np.ndarray, max_end: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and id of every piece in ``data``. A match at ``i`` must end by ``max_end[i]``."""
        start = end = np.arange(len(data))
        node = np.zeros_like(start)
        results = []
        while len(start):
            node = self.arcs.get_indexer(node << 8 | data[end]) + 1
            end = end + 1
            piece_ids = self.piece_at[node]
            matched_idx = np.flatnonzero(piece_ids != _NONE)
            results.append(
                (start[matched_idx], end[matched_idx], piece_ids[matched_idx])
            )
            active_idx = np.flatnonzero((node > 0) & (end < max_end[start]))
            start = start[active_idx]
            end = end[active_idx]
            node = node[active_idx]
        return tuple(map(np.concatenate, zip(*results)))


class Lattice:
    """Segmentation lattice for non-empty words, with a node per byte boundary and an edge per matching piece.

    Edges are sorted by start offset within their word, so each step processes all words at once.

    Attributes:
        word: The word index of each edge.
        piece: The piece id of each edge.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = flatten_bytes(words)
        lengths = np.diff(offsets)
        byte_to_word = np.repeat(np.arange(len(words)), lengths)
        start, end, piece_ids = trie.matches(data, offsets[1:][byte_to_word])
        offset_in_word = positions_within_groups(lengths).astype(
            np.min_scalar_type(lengths.max())
        )[start]
        order = np.argsort(offset_in_word, kind="stable")
        self.word = byte_to_word[start[order]]
        self.piece = piece_ids[order]
        self._tail, self._head = start[order] + self.word, end[order] + self.word
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = offsets[1:] + np.arange(len(words))
        bounds = np.cumsum(np.bincount(offset_in_word)).tolist()
        self._steps = list(map(slice, [0, *bounds], bounds))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each word under each model, marginalised over all segmentations.

        ``log_probabilities`` has one row per piece.
        """
        forward = self._empty_sums(self._first, log_probabilities.shape[1:])
        for step in self._steps:
            self._extend(
                forward,
                self._tail[step],
                self._head[step],
                log_probabilities.take(self.piece[step], axis=0),
            )
        return forward[self._last]

    def edge_posteriors(self, log_weights: np.ndarray) -> np.ndarray:
        """Compute each edge's posterior probability using forward-backward, given one log weight per edge."""
        forward = self._empty_sums(self._first)
        backward = self._empty_sums(self._last)
        for step in self._steps:
            self._extend(forward, self._tail[step], self._head[step], log_weights[step])
        for step in reversed(self._steps):
            np.logaddexp.at(
                backward,
                self._tail[step],
                backward[self._head[step]] + log_weights[step],
            )
        return np.exp(
            forward[self._tail]
            + log_weights
            + backward[self._head]
            - forward[self._last][self.word]
        )

    def _empty_sums(
        self, start_nodes: np.ndarray, model_shape: tuple[int, ...] = ()
    ) -> np.ndarray:
        log_sums = np.full((self._last[-1] + 1, *model_shape), -np.inf)
        log_sums[start_nodes] = 0.0
        return log_sums

    @staticmethod
    def _extend(
        log_sums: np.ndarray,
        tail: np.ndarray,
        head: np.ndarray,
        log_weights: np.ndarray,
    ) -> None:
        """Apply one forward step to ``log_sums`` in place. The nodes in ``head`` must be distinct."""
        log_sums[head] = np.logaddexp(
            log_sums.take(head, axis=0), log_sums.take(tail, axis=0) + log_weights
        )
