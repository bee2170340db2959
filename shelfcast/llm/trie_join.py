"""A Hamming-distance self-join over binary tries, for the cells (buckets) of fingerprints within one task.

Nodes are traversed in pairs. The number of bits on which all of one node's values differ from all of the other's can
only grow with depth, so a pair is pruned as soon as it exceeds the maximum distance. When only connected components are
needed, pairs that are already connected are pruned too, which avoids quadratic cost on clusters of near-duplicates.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfcast.llm.batches import run_start_mask
from shelfcast.llm.components import unite

_PAIR_BATCH_SIZE = 1 << 14


class Tries(NamedTuple):
    """One path-compressed binary trie per cell. The first ``cells`` nodes are the roots.

    A node covers the values from index ``first`` to ``last`` inclusive, all of which have the bits in ``ones`` set and
    the bits in ``zeros`` clear. The children of an internal node are ``left`` and ``left + 1``.
    """

    cells: int
    first: np.ndarray
    last: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray
    left: np.ndarray

    @classmethod
    def build(cls, cells: np.ndarray, values: np.ndarray) -> "Tries":
        """Build the tries. The values of each cell must be contiguous, distinct and sorted."""
        bits = np.append(values, 0).view(np.uint64)
        # A sorted range splits at the adjacent pair with the highest differing bit, which also has the largest XOR.
        adjacent_xor = bits ^ np.roll(bits, 1)
        xor_order = np.argsort(adjacent_xor)
        xor_rank = np.argsort(xor_order)
        cell_offsets = np.append(np.flatnonzero(run_start_mask(cells)), len(values))
        levels = [np.column_stack([cell_offsets[:-1], cell_offsets[1:]])]
        while len(internal := levels[-1][levels[-1][:, 1] - levels[-1][:, 0] > 1]):
            split_points = xor_order[
                np.maximum.reduceat(xor_rank, (internal + [1, 0]).ravel())[::2]
            ]
            levels.append(
                np.column_stack(
                    [internal[:, 0], split_points, split_points, internal[:, 1]]
                ).reshape(-1, 2)
            )
        first, stop = np.concatenate(levels).T.copy()
        ones, zeros = (
            np.concatenate(
                [
                    np.bitwise_and.reduceat(bitmasks, level.ravel())[::2]
                    for level in levels
                ]
            )
            for bitmasks in (bits, ~bits)
        )
        return cls(
            len(levels[0]),
            first,
            stop - 1,
            ones,
            zeros,
            len(levels[0]) + 2 * (np.cumsum(stop - first > 1) - 1),
        )

    def join(
        self, max_distance: int, roots: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of index pairs for values in the same cell that differ in at most ``max_distance`` bits.

        Pairs with the same entry in ``roots`` may be skipped. The caller may union components between batches.
        """
        spans = self.last - self.first
        run_ids = np.cumsum(run_start_mask(roots))
        stack = [(np.arange(self.cells), np.arange(self.cells))]
        while stack:
            node_a, node_b = stack.pop()
            differing_bits = (self.ones[node_a] & self.zeros[node_b]) | (
                self.zeros[node_a] & self.ones[node_b]
            )
            within_distance = np.flatnonzero(
                np.bitwise_count(differing_bits) <= max_distance
            )
            node_a = node_a[within_distance]
            node_b = node_b[within_distance]
            is_connected = roots[self.first[node_a]] == roots[self.first[node_b]]
            for node in (node_a, node_b):
                is_connected &= run_ids[self.first[node]] == run_ids[self.last[node]]
            is_leaf_pair = spans[node_a] + spans[node_b] == 0
            if len(matches := np.flatnonzero(is_leaf_pair & ~is_connected)):
                yield self.first[node_a[matches]], self.first[node_b[matches]]
                run_ids = np.cumsum(run_start_mask(roots))

            # Expand the larger node of each pair, or both sides when a node is paired with itself.
            to_expand = np.flatnonzero(~is_leaf_pair & ~is_connected)
            node_a = node_a[to_expand]
            node_b = node_b[to_expand]
            expand_a = spans[node_a] >= spans[node_b]
            expand_b = ~expand_a | (node_a == node_b)
            self_pair_left = self.left[node_a[node_a == node_b]]
            node_a = np.where(expand_a, self.left[node_a], node_a)
            node_b = np.where(expand_b, self.left[node_b], node_b)
            child_pairs = np.hstack(
                [
                    [node_a, node_b],
                    [node_a + expand_a, node_b + expand_b],
                    [self_pair_left, self_pair_left + 1],
                ]
            )
            stack += [
                child_pairs[:, start : start + _PAIR_BATCH_SIZE]
                for start in range(0, child_pairs.shape[1], _PAIR_BATCH_SIZE)
            ]


def find_close_pairs(
    cells: np.ndarray, values: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all index pairs whose values share a cell and differ in at most ``max_distance`` bits."""
    return Tries.build(cells, values).join(max_distance, np.arange(len(values)))


def find_component_roots(
    cells: np.ndarray, values: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return, for each value, the smallest index in its connected component within its cell.

    Passes with small distances run first. They are cheap and merge most of a dense cluster before the full traversal.
    """
    tries = Tries.build(cells, values)
    roots = np.arange(len(values))
    for distance in sorted({min(1, max_distance), min(2, max_distance), max_distance}):
        for left_idx, right_idx in tries.join(distance, roots):
            unite(roots, left_idx, right_idx)
    return roots
