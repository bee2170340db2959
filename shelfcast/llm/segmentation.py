"""Vectorized forward-backward algorithm over all segmentations of a batch of words into vocabulary pieces."""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.batches import string_bytes, value_lengths, lengths_to_offsets

# Per node: its key (256 * parent id + byte) and the id of the piece that ends there, or -1. The root's id is -1.
Trie = tuple[pd.Index, np.ndarray]

# For longer words, log-probability sums grow too large for float32 to represent small increments.
_MAX_FLOAT32_WORD_BYTES = 500


def build_trie(pieces: list[bytes]) -> Trie:
    """The prefix tree of ``pieces``, among which must be every single byte, so that any word can be cut."""
    if sum(len(piece) == 1 for piece in set(pieces)) < 256:
        raise ValueError("the vocabulary must have a piece for every single byte")
    nodes: dict[int, int] = {}
    terminal_nodes = []
    for piece in pieces:
        node = -1
        for byte in piece:
            node = nodes.setdefault(256 * node + byte, len(nodes))
        terminal_nodes.append(node)
    node_to_piece = np.full(len(nodes), -1)
    node_to_piece[terminal_nodes] = np.arange(len(pieces))
    return pd.Index(list(nodes)), node_to_piece


class Lattice:
    """Segmentation lattice for a batch of space-prefixed words, with one arc per occurrence of a piece.

    Arcs that start at the same offset within their words end at distinct positions, so one vectorized step applies
    them all. Words are never truncated: the number of steps is the byte length of the longest word.
    """

    def __init__(self, trie: Trie, words: pa.Array) -> None:
        keys, node_to_piece = trie
        # The trailing space is never read. It is a sentinel that gives the end of each word its own position.
        padded_words = pc.binary_join_element_wise(
            " ", words.cast(pa.string()), " ", ""
        )
        data = string_bytes(padded_words)
        offsets = lengths_to_offsets(value_lengths(padded_words))
        self._begins = offsets[:-1]
        self._ends = offsets[1:] - 1
        depth = np.arange(len(data)) - self._begins.repeat(np.diff(offsets))
        self._depth = depth.astype(np.min_scalar_type(depth.max()))
        in_word = np.ones(len(data), bool)
        in_word[self._ends] = False
        positions, arcs = np.flatnonzero(in_word), []
        node = np.full(len(positions), -1)
        while len(positions):
            node = keys.get_indexer(256 * node + data[positions])
            matched = np.flatnonzero(node >= 0)
            positions = positions[matched] + 1
            node = node[matched]
            terminal = np.flatnonzero(node_to_piece[node] >= 0)
            active = np.flatnonzero(in_word[positions])
            arcs.append(
                (
                    positions[terminal] - len(arcs) - 1,
                    positions[terminal],
                    node_to_piece[node[terminal]],
                )
            )
            positions, node = positions[active], node[active]
        self._starts, self._stops, self._pieces = map(np.concatenate, zip(*arcs))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over segmentations, per column of ``log_probabilities``."""
        if self._depth.max() > _MAX_FLOAT32_WORD_BYTES:
            log_probabilities = log_probabilities.astype(float)
        return self._sweep(log_probabilities, forward=True)[self._ends]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by ``word_counts``."""
        log_probs_f64 = log_probabilities.astype(float)
        log_alpha = self._sweep(log_probs_f64, forward=True)
        log_beta = self._sweep(
            log_probs_f64,
            forward=False,
            start=np.log(word_counts) - log_alpha[self._ends],
        )
        arc_counts = np.exp(
            log_alpha[self._starts]
            + log_probs_f64[self._pieces]
            + log_beta[self._stops]
        )
        return np.bincount(self._pieces, arc_counts, len(log_probs_f64))

    def _sweep(
        self,
        log_probabilities: np.ndarray,
        forward: bool,
        start: np.ndarray | float = 0,
    ) -> np.ndarray:
        """Run the forward or backward pass, returning the log-sum-exp of the paths at each position plus ``start``."""
        sources, targets = (
            (self._starts, self._stops) if forward else (self._stops, self._starts)
        )
        log_sums = np.full(
            (len(self._depth), *log_probabilities.shape[1:]),
            -np.inf,
            log_probabilities.dtype,
        )
        log_sums[self._begins if forward else self._ends] = start
        depths = self._depth[sources]
        order = np.argsort(depths, kind="stable")
        steps = list(pairwise(lengths_to_offsets(np.bincount(depths)).tolist()))
        sources = sources[order]
        targets = targets[order]
        pieces = self._pieces[order]
        for lo, hi in steps if forward else reversed(steps):
            current = log_sums.take(targets[lo:hi], axis=0)
            incoming = log_sums.take(sources[lo:hi], axis=0) + log_probabilities.take(
                pieces[lo:hi], axis=0
            )
            log_sums[targets[lo:hi]] = np.maximum(current, incoming) + np.log1p(
                np.exp(-abs(current - incoming))
            )
        return log_sums
