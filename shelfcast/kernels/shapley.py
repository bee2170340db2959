"""Exact path-dependent TreeSHAP, where absent features follow the background distribution (Lundberg et al., 2020).

For a given coalition, a leaf's weight is a product over the features on its path. A feature in the coalition gives 1 if
the row satisfies its conditions and 0 otherwise; any other gives the fraction of the background that satisfies them.
Shapley weights are Beta integrals, so a feature's value is an integral over the probability ``t`` that each other
feature is in the coalition. The integrand is a polynomial of degree less than the path length, so Gauss-Legendre
quadrature is exact with a few points.
"""

from typing import NamedTuple

import numpy as np

from shelfcast.kernels.forest import Forest

_TREE_BATCH_SIZE = 16
_CELL_BATCH_SIZE = 1 << 15
_ROWS_PER_WAY, _ROWS_FOR_LOOKUP = 4, 512


class LeafPaths(NamedTuple):
    """Root-to-leaf split conditions, as arrays of shape (levels, leaves).

    A row satisfies a condition if ``low < value <= high`` for its ``column``. Repeated splits on a feature tighten its
    first condition. Unused levels are padded with a condition that is true for every row and all the background.
    """

    column: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray


def explain(
    forest: Forest, model: int, features: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the baseline margin and the SHAP values by row and feature. ``features`` has shape (features, rows)."""
    baseline = forest.base_scores[model]
    shap_values = np.zeros((features.shape[1], len(features)))
    roots = forest.roots[forest.first_tree[model] :][: forest.tree_counts[model]]
    for start in range(0, len(roots), _TREE_BATCH_SIZE):
        leaf_values, paths = _paths(forest, roots[start : start + _TREE_BATCH_SIZE])
        baseline += leaf_values @ paths.share.prod(axis=0)
        # A path has few possible match patterns. With many rows, a precomputed lookup table is cheaper.
        use_lookup = len(shap_values) >= max(
            _ROWS_PER_WAY << len(paths.share), _ROWS_FOR_LOOKUP
        )
        shap_values += (_shap_by_lookup if use_lookup else _row_by_row)(
            leaf_values, paths, features
        )
    return baseline, shap_values


def _row_by_row(
    leaf_values: np.ndarray, paths: LeafPaths, features: np.ndarray
) -> np.ndarray:
    """Compute the SHAP contributions of the given leaves directly, with shape (rows, features)."""
    shap_values = np.zeros(features.shape[::-1])
    step = max(_CELL_BATCH_SIZE // max(paths.share.size, 1), 1)
    quadrature = _quadrature_rule(paths)
    for rows in (
        slice(start, start + step) for start in range(0, len(shap_values), step)
    ):
        inputs = features.T[rows][:, paths.column]
        contribs = _leaf_contributions(
            leaf_values,
            paths.share,
            (paths.low < inputs) & (inputs <= paths.high),
            quadrature,
        )
        flat_idx = np.arange(len(inputs))[:, None, None] * len(features) + paths.column
        np.add.at(shap_values[rows].ravel(), flat_idx.ravel(), contribs.ravel())
    return shap_values


def _shap_by_lookup(
    leaf_values: np.ndarray, paths: LeafPaths, features: np.ndarray
) -> np.ndarray:
    """Like ``_row_by_row``, but with per-leaf lookup tables indexed by a bitmask of the conditions a row satisfies."""
    n_levels = len(paths.share)
    quadrature = _quadrature_rule(paths)
    shap_values = np.zeros(features.shape)
    patterns = (
        np.arange(2**n_levels)[:, None, None] >> np.arange(n_levels)[::-1, None]
    ) % 2 == 1
    inputs = np.ascontiguousarray(features)
    step = max(_CELL_BATCH_SIZE // max(patterns.size, 1), 1)
    for batch in (
        slice(start, start + step) for start in range(0, len(leaf_values), step)
    ):
        tables = np.ascontiguousarray(
            _leaf_contributions(
                leaf_values[batch], paths.share[:, batch], patterns, quadrature
            ).T
        )
        match_cache = {}
        for table, columns, lows, highs in zip(
            tables, *(field[:, batch].T.tolist() for field in paths[:3])
        ):
            bitmask = np.zeros(inputs.shape[1], np.min_scalar_type(2**n_levels - 1))
            for column, low, high in zip(columns, lows, highs):
                if (column, low, high) not in match_cache:
                    match_cache[column, low, high] = (
                        (low < inputs[column]) & (inputs[column] <= high)
                    ).view(np.uint8)
                bitmask += bitmask
                bitmask += match_cache[column, low, high]
            for column, contribs in zip(
                columns, table.take(bitmask, axis=1, mode="clip")
            ):
                shap_values[column] += contribs
    return shap_values.T


def _quadrature_rule(paths: LeafPaths) -> list[tuple[float, float]]:
    """Return the Gauss-Legendre (point, weight) pairs on [0, 1] for integrating over these paths."""
    points, weights = np.polynomial.legendre.leggauss(
        max((len(paths.share) + 1) // 2, 1)
    )
    return list(zip((points + 1) / 2, weights / 2))


def _leaf_contributions(
    leaf_values: np.ndarray,
    cover_ratio: np.ndarray,
    matches: np.ndarray,
    quadrature: list[tuple],
) -> np.ndarray:
    """Return SHAP contributions by row, level and leaf, given which conditions each row ``matches``."""
    integral = 0
    for prob, weight in quadrature:
        # The lower bound avoids 0 / 0 when neither the row nor the background satisfies a condition.
        factors = np.maximum(cover_ratio * (1 - prob), 1e-30) + prob * matches
        integral += weight * leaf_values * factors.prod(axis=1, keepdims=True) / factors
    return integral * (matches - cover_ratio)


def _paths(forest: Forest, node: np.ndarray) -> tuple[np.ndarray, LeafPaths]:
    """Return the leaf values and root-to-leaf paths of the trees rooted at ``node``."""
    padding = LeafPaths(-1, -np.inf, np.inf, 1.0)
    paths = LeafPaths(*(np.full((0, len(node)), value) for value in padding))
    while (is_split := forest.left[node] != node).any():
        parent_idx = np.repeat(np.arange(len(node)), 1 + is_split)
        is_right, node = np.diff(parent_idx, prepend=-1) == 0, node[parent_idx]
        paths = LeafPaths(
            *(
                np.vstack([field[:, parent_idx], np.full(len(node), pad)])
                for field, pad in zip(paths, padding)
            )
        )
        active = np.flatnonzero(is_split[parent_idx])
        is_right = is_right[active]
        threshold = forest.threshold[node[active]]
        left = forest.left[node[active]]
        column = forest.column[node[active]]
        level = np.vstack(
            [paths.column[:-1, active] == column, np.ones(len(active), bool)]
        ).argmax(axis=0)
        node[active], parent_cover = (
            left + is_right,
            forest.cover[left] + forest.cover[left + 1],
        )
        paths.column[level, active] = column
        paths.low[level, active] = np.maximum(
            paths.low[level, active], np.where(is_right, threshold, -np.inf)
        )
        paths.high[level, active] = np.minimum(
            paths.high[level, active], np.where(is_right, np.inf, threshold)
        )
        paths.share[level, active] *= np.where(
            parent_cover > 0,
            forest.cover[node[active]] / np.maximum(parent_cover, 1),
            0.5,
        )
    return forest.leaf_value[node], paths._replace(column=np.maximum(paths.column, 0))
