"""Scores small ensembles of shallow trees by evaluating every split on every row, which is cheaper than traversal."""

from itertools import pairwise

import numpy as np

# Maximum tree depth, and maximum total leaf count after padding each tree to the model's depth.
MAX_SHORT_DEPTH, MAX_SHORT_LEAVES = 7, 4096

# Small enough for the split results of a batch to fit in the CPU cache.
_ROW_BATCH_SIZE = 4096
# Minimum average number of (row, predicate) pairs per feature for a separate call per feature to be faster.
_PAIRS_PER_CALL = 4096


class CompactTreeModel:
    """Perfect binary trees of equal depth, laid out as for ``row_sets.add_leaves``. Identical splits are deduplicated."""

    def __init__(
        self, column: np.ndarray, threshold: np.ndarray, leaf_value: np.ndarray
    ) -> None:
        thresholds, rank = np.unique(threshold, return_inverse=True)
        predicates, self._asked = np.unique(
            column * len(thresholds) + rank, return_inverse=True
        )
        self._column = predicates // len(thresholds)
        self._threshold = thresholds[predicates % len(thresholds), None]
        bounds = [
            *np.unique(self._column, return_index=True)[1].tolist(),
            len(predicates),
        ]
        self._by_feature = {
            int(self._column[start]): self._threshold[start:end]
            for start, end in pairwise(bounds)
        }
        self._leaf_value = leaf_value
        self._first_leaf = np.arange(
            0, leaf_value.size, leaf_value.shape[1], dtype=np.uint16
        )[:, None]

    def add_leaves(self, features: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the sum of leaf values for each index in ``rows``. ``features`` has shape (features, rows)."""
        sums = np.empty(len(rows))
        for batch in (
            slice(start, start + _ROW_BATCH_SIZE)
            for start in range(0, len(rows), _ROW_BATCH_SIZE)
        ):
            leaf_idx = self._leaves(
                self._answers(features, rows[batch]), len(rows[batch])
            )
            sums[batch] = self._leaf_value.take(
                leaf_idx + self._first_leaf, mode="clip"
            ).sum(axis=0)
        return sums

    def _answers(self, features: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Evaluate each distinct split predicate, returning one packed bit per row that is set if the row goes right."""
        with np.errstate():
            # NumPy copies array rows shorter than its buffer, which takes three times as long as comparing them.
            np.setbufsize(64)
            if len(self._column) * len(rows) < _PAIRS_PER_CALL * len(self._by_feature):
                return np.packbits(
                    features.take(rows, axis=1).take(self._column, axis=0)
                    > self._threshold,
                    axis=1,
                )
            masks = (
                features[feature].take(rows) > thresholds
                for feature, thresholds in self._by_feature.items()
            )
            return np.concatenate([np.packbits(mask, axis=1) for mask in masks])

    def _leaves(self, predicate_bits: np.ndarray, n_rows: int) -> np.ndarray:
        """Return the leaf index for each tree and row. Its bits encode the branch taken at each level."""
        goes_right = predicate_bits.take(self._asked[None], axis=0)
        n_splits = len(self._asked) // 2 + 1
        # Working bottom-up, each split prepends its own bit to the path bits of the child it selects.
        path_bits = goes_right[:, n_splits - 1 :]
        while n_splits := n_splits // 2:
            parent = goes_right[:, n_splits - 1 : 2 * n_splits - 1]
            left = path_bits[:, ::2]
            right = path_bits[:, 1::2]
            path_bits = np.concatenate([parent, left ^ (left ^ right) & parent])
        leaf_idx, *lower_bits = np.unpackbits(path_bits[:, 0], axis=2, count=n_rows)
        for bit in lower_bits:
            leaf_idx += leaf_idx
            leaf_idx += bit
        return leaf_idx
