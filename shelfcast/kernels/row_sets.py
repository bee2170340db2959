"""Bitset-based scoring of many rows with many shallow trees. One machine word evaluates a split for 64 rows."""

import numpy as np

# Leaf indices are stored in one byte.
MAX_DEPTH = 8

# A feature's bitsets use one bit per row and distinct value: 3 MB at most.
_ROW_BATCH_SIZE = 5120
# Small enough for the bitsets of one tree level to fit in the CPU cache.
_WORD_BATCH_SIZE = 1 << 16


def add_leaves(
    features: np.ndarray,
    column: np.ndarray,
    threshold: np.ndarray,
    leaf_value: np.ndarray,
) -> np.ndarray:
    """Return each row's sum of leaf values over perfect binary trees of equal depth.

    Args:
        features: Shape (features, rows).
        column, threshold: Shape (splits, trees), in heap order. A row goes right if its value exceeds the threshold.
        leaf_value: Shape (trees, leaves).
    """
    feature_splits = {
        feature: np.flatnonzero(column == feature) for feature in np.unique(column)
    }
    sums = np.zeros(features.shape[1])
    depth = len(column).bit_length()
    for rows in (
        slice(start, start + _ROW_BATCH_SIZE)
        for start in range(0, len(sums), _ROW_BATCH_SIZE)
    ):
        batch_sums, (bitsets, bitset_idx) = sums[rows], _right_branch_bitsets(
            features[:, rows], feature_splits, threshold
        )
        step = max(_WORD_BATCH_SIZE // (bitsets.shape[1] << depth), 1)
        for trees in (
            slice(start, start + step) for start in range(0, len(leaf_value), step)
        ):
            for values, leaf_idx in zip(
                leaf_value[trees], _leaves(bitsets, bitset_idx[:, trees], depth)
            ):
                batch_sums += values.take(leaf_idx[: len(batch_sums)], mode="clip")
    return sums


def _right_branch_bitsets(
    features: np.ndarray, feature_splits: dict[int, np.ndarray], threshold: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return bitsets of the rows at or above each distinct feature value, and each split's right-branch bitset index."""
    row_idx = np.arange(features.shape[1])
    n_words = -(-features.shape[1] // 64)
    row_bits = np.uint64(1) << (row_idx % 64).astype(np.uint64)
    bitsets = []
    bitset_idx = np.empty(threshold.size, np.intp)
    for feature, splits in feature_splits.items():
        distinct, rank = np.unique(
            np.fmax(features[feature], -np.inf), return_inverse=True
        )
        value_bitsets = np.zeros((len(distinct) + 1, n_words), "<u8")
        np.add.at(value_bitsets.ravel(), rank * n_words + row_idx // 64, row_bits)
        bitset_idx[splits] = sum(map(len, bitsets)) + np.searchsorted(
            distinct, threshold.take(splits), side="right"
        )
        bitsets.append(np.bitwise_or.accumulate(value_bitsets[::-1])[::-1])
    return np.concatenate(bitsets), bitset_idx.reshape(threshold.shape)


def _leaves(bitsets: np.ndarray, bitset_idx: np.ndarray, depth: int) -> np.ndarray:
    """Return the leaf index for each tree and row. Its bits encode the branch taken at each level."""
    n_trees = bitset_idx.shape[1]
    n_words = bitsets.shape[1]
    node_masks = np.full((1, n_trees, n_words), ~np.uint64(0))
    leaf_idx = np.zeros((n_trees, 64 * n_words), np.uint8)
    for level in range(depth):
        right_masks = bitsets.take(
            bitset_idx[2**level - 1 : 2 ** (level + 1) - 1], axis=0
        )
        right_masks &= node_masks
        leaf_idx += leaf_idx
        leaf_idx += np.unpackbits(
            np.bitwise_or.reduce(right_masks).view(np.uint8), axis=1, bitorder="little"
        )
        if level + 1 < depth:
            node_masks = np.stack(
                [node_masks ^ right_masks, right_masks], axis=1
            ).reshape(-1, n_trees, n_words)
    return leaf_idx
