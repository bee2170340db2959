"""Vectorized traversal of tree ensembles."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfcast.kernels.row_sets import MAX_DEPTH, add_leaves
from shelfcast.kernels.short_models import (
    MAX_SHORT_DEPTH,
    MAX_SHORT_LEAVES,
    CompactTreeModel,
)

# Memory per node in a forest's arrays, excluding ``cover``.
BYTES_PER_NODE = 36

# (row, tree) pairs per traversal batch, sized so the working arrays fit in the CPU cache.
_TRAVERSAL_BATCH_SIZE = 10_000
# Trees evaluated on all rows before moving to the next batch, so a large model's nodes also stay in cache.
_TREE_BATCH_SIZE = 32
# Minimum tree count, and rows per leaf, at which scoring a model's rows in bulk beats per-row traversal.
_TREES_TOGETHER, _ROWS_PER_LEAF = 8, 4
# Minimum tree count at which representing rows as bitsets is faster.
_MIN_TREES_FOR_BITSETS = 128

_MODEL_FIELDS = ("model_ids", "base_scores", "first_tree", "tree_counts", "depths")
# Placeholder run for a model with no trees: a single leaf with value 0.
_EMPTY_TREE_DEFAULTS = dict.fromkeys(
    ("tree", "node", "threshold", "left_node", "right_node", "leaf_value", "cover"), 0
)


class Forest(NamedTuple):
    """The trees of multiple models, stored in flat arrays.

    A model's entries in ``roots`` are contiguous, starting at its ``first_tree``. A right child is stored directly
    after its left sibling. A leaf is its own left child and has an infinite threshold, so traversal stays on it.
    ``column`` is the index of a node's feature in ``names``, and ``number`` is the node's id within its tree.
    ``cover`` is empty unless the input nodes include it.
    """

    names: Sequence[str]
    model_ids: np.ndarray
    base_scores: np.ndarray
    first_tree: np.ndarray
    tree_counts: np.ndarray
    depths: np.ndarray
    roots: np.ndarray
    column: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    leaf_value: np.ndarray
    number: np.ndarray
    cover: np.ndarray

    @classmethod
    def from_runs(cls, runs: pa.Table) -> "Forest":
        """Build a forest from ``ModelSet.described_runs``, converting one row at a time."""
        order = np.lexsort(
            [runs[name].to_numpy() for name in ("first_tree", "model_id")]
        )
        rows = ({name: runs[name][i] for name in runs.column_names} for i in order)
        return cls.combine([cls._from_run(row) for row in rows])

    @classmethod
    def combine(cls, forests: Sequence["Forest"]) -> "Forest":
        """Merge ``forests`` into one. A model's trees may be split across consecutive forests."""
        names = list(dict.fromkeys(name for forest in forests for name in forest.names))
        index_by_name = {name: i for i, name in enumerate(names)}
        parts = []
        tree_offset = 0
        node_offset = 0
        for forest in forests:
            column = np.array([index_by_name[name] for name in forest.names])[
                forest.column
            ]
            shifted = forest._replace(
                first_tree=forest.first_tree + tree_offset,
                roots=forest.roots + node_offset,
            )
            parts.append(
                shifted._replace(column=column, left=forest.left + node_offset)[1:]
            )
            tree_offset = tree_offset + len(forest.roots)
            node_offset = node_offset + len(forest.left)
        combined = cls(names, *map(np.concatenate, zip(*parts)))
        model_starts = np.flatnonzero(
            np.append(True, combined.model_ids[1:] != combined.model_ids[:-1])
        )
        merged = {name: getattr(combined, name)[model_starts] for name in _MODEL_FIELDS}
        merged["tree_counts"] = np.add.reduceat(combined.tree_counts, model_starts)
        merged["depths"] = np.maximum.reduceat(combined.depths, model_starts)
        return combined._replace(
            **{
                name: values[np.argsort(merged["model_ids"])]
                for name, values in merged.items()
            }
        )

    @classmethod
    def _from_run(cls, run: dict[str, pa.Scalar]) -> "Forest":
        fields = {
            name: (
                run[name].values.to_numpy()
                if run[name].is_valid
                else np.array([default])
            )
            for name, default in (_EMPTY_TREE_DEFAULTS | {"feature_index": -1}).items()
            if name in run
        }
        tree_keys = fields["tree"].astype(np.int64) << 32
        is_split = fields["feature_index"] >= 0
        key_order = np.argsort(tree_keys + fields["node"])
        node_keys = (tree_keys + fields["node"])[key_order]
        levels = [key_order[fields["node"][key_order] == 0]]
        while len(parents := levels[-1][is_split[levels[-1]]]):
            children = np.column_stack(
                [fields["left_node"][parents], fields["right_node"][parents]]
            )
            child_keys = (tree_keys[parents, None] + children).ravel()
            child_idx = np.minimum(
                np.searchsorted(node_keys, child_keys), len(node_keys) - 1
            )
            if (node_keys[child_idx] != child_keys).any() or sum(
                map(len, levels)
            ) + len(child_idx) > len(node_keys):
                raise ValueError("the model nodes do not form trees")
            levels.append(key_order[child_idx])

        order = np.concatenate(levels)
        num_trees = len(levels[0])
        feature_names = run["features"].as_py()
        is_split = is_split[order]
        model_values = (
            run["model_id"].as_py(),
            run["base_score"].as_py(),
            0,
            num_trees,
            len(levels) - 1,
        )
        return cls(
            [*feature_names, ""],
            *(np.array([value]) for value in model_values),
            roots=np.arange(num_trees),
            column=np.minimum(fields["feature_index"][order], len(feature_names)),
            threshold=np.where(is_split, fields["threshold"][order], np.inf),
            left=np.where(
                is_split,
                num_trees + 2 * (np.cumsum(is_split) - 1),
                np.arange(len(order)),
            ),
            leaf_value=fields["leaf_value"][order].astype(float),
            number=fields["node"][order].astype(np.int32),
            cover=(
                fields["cover"][order] if "cover" in fields else np.empty(0, np.int64)
            ),
        )

    def over(self, names: Sequence[str]) -> "Forest":
        """Return the forest with its feature indices remapped to the order of ``names``."""
        column = np.array(
            [names.index(name) if name in names else -1 for name in self.names], np.intp
        )[self.column]
        # A missing feature is treated as 0 for every row, so its splits always take the same branch.
        threshold = np.where(
            column < 0, np.where(self.threshold >= 0, np.inf, -np.inf), self.threshold
        )
        return self._replace(
            names=names, column=np.maximum(column, 0), threshold=threshold
        )

    def positions(self, model_ids: np.ndarray) -> np.ndarray:
        """Return the index of each model id in the per-model arrays."""
        indices = np.searchsorted(self.model_ids, model_ids)
        unknown_ids = model_ids[self.model_ids.take(indices, mode="clip") != model_ids]
        if len(unknown_ids):
            raise ValueError(f"there is no model {unknown_ids[0]}")
        return indices

    def margins(
        self,
        features: np.ndarray,
        rows: np.ndarray,
        model_ids: np.ndarray,
        cache: dict[int, CompactTreeModel] | None = None,
    ) -> np.ndarray:
        """Return the base score plus the sum of leaf values for each (row, model) pair.

        Args:
            features: Feature matrix of shape (num_features, num_rows).
            cache: Compact models to reuse across calls. Pass an empty dict on the first call.
        """
        models = self.positions(model_ids)
        cache = {} if cache is None else cache
        margins = self.base_scores[models]
        is_shallow = (self.depths > 0) & (self.depths <= MAX_DEPTH)
        row_counts = np.bincount(models, minlength=len(self.depths))
        bulk_eligible = is_shallow & (row_counts >> self.depths >= _ROWS_PER_LEAF)
        use_bitsets = bulk_eligible & (self.tree_counts >= _MIN_TREES_FOR_BITSETS)
        is_compact = (self.depths <= MAX_SHORT_DEPTH) & (
            self.tree_counts << self.depths <= MAX_SHORT_LEAVES
        )
        use_bulk = use_bitsets | bulk_eligible & is_compact & (
            self.tree_counts >= _TREES_TOGETHER
        )
        for model in np.flatnonzero(use_bulk).tolist():
            pairs = np.flatnonzero(models == model)
            if use_bitsets[model]:
                margins[pairs] += add_leaves(
                    features.take(rows[pairs], axis=1), *self._full_trees(model)
                )
            else:
                cache[model] = cache.get(model) or CompactTreeModel(
                    *self._full_trees(model)
                )
                margins[pairs] += cache[model].add_leaves(features, rows[pairs])
        remaining = np.flatnonzero(~use_bulk[models])
        for pairs, leaves in self.walk(
            features, rows[remaining], models[remaining], all_trees=False
        ):
            margins[remaining[pairs]] += self.leaf_value.take(leaves).sum(axis=1)
        return margins

    def walk(
        self,
        features: np.ndarray,
        rows: np.ndarray,
        models: np.ndarray,
        all_trees: bool = True,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (row, model) pair indices and the leaves reached. Trees are batched unless ``all_trees``."""
        flat_features = features.ravel()
        stride = features.shape[1]
        for pairs, node, depth in self._starts(models, all_trees):
            row = np.repeat(rows[pairs], len(node) // len(pairs))
            for _ in range(depth):
                flat_idx = self.column.take(node, mode="clip")
                flat_idx *= stride
                flat_idx += row
                goes_right = flat_features.take(
                    flat_idx, mode="clip"
                ) > self.threshold.take(node, mode="clip")
                node = self.left.take(node, mode="clip")
                node += goes_right
            yield pairs, node.reshape(len(pairs), -1)

    def visits(
        self, features: np.ndarray, rows: np.ndarray, models: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Count the rows reaching each visited node, as ``model_id``, ``tree`` (1-based), ``node`` and ``rows``."""
        counts = np.zeros(len(self.left), np.int64)
        unique_models = np.unique(models)
        for _, leaves in self.walk(features, rows, models, all_trees=False):
            np.add.at(counts, leaves.ravel(), 1)
        model = np.repeat(unique_models, self.tree_counts[unique_models])
        tree = np.arange(len(model)) - np.searchsorted(model, model)
        levels = [
            np.stack(
                [
                    self.model_ids[model],
                    tree + 1,
                    self.roots[self.first_tree[model] + tree],
                ]
            )
        ]
        splits = []
        while (
            parents := levels[-1][:, self.left[levels[-1][2]] != levels[-1][2]]
        ).size:
            splits.append(parents[2])
            levels.append(parents.repeat(2, axis=1))
            levels[-1][2] = (self.left[parents[2], None] + [0, 1]).ravel()
        for parents in reversed(splits):
            counts[parents] = (
                counts[self.left[parents]] + counts[self.left[parents] + 1]
            )
        nodes = np.hstack(levels)
        model_id, tree, node = nodes[:, counts[nodes[2]] > 0]
        return {
            "model_id": model_id,
            "tree": tree,
            "node": self.number[node],
            "rows": counts[node],
        }

    def changes_without(
        self, features: np.ndarray, rows: np.ndarray, models: np.ndarray
    ) -> np.ndarray:
        """Return the change in margin from ablating each feature (setting it to 0), for each (row, model) pair.

        A tree is traversed again only for features that would change the row's decision path, at most one per level.
        """
        deltas = np.zeros((len(rows), len(features)))
        for pairs, roots, depth in self._starts(models, all_trees=False):
            pair = np.repeat(pairs, len(roots) // len(pairs))
            node = roots
            row = rows[pair]
            alters_path = np.zeros((len(roots), len(features)), dtype=bool)
            for _ in range(depth):
                column = self.column[node]
                threshold = self.threshold[node]
                goes_right = features[column, row] > threshold
                flipped = np.flatnonzero(goes_right != (threshold < 0))
                alters_path[flipped, column[flipped]] = True
                node = self.left[node] + goes_right
            path_idx, ablated_col = np.nonzero(alters_path)
            alt_node, row = roots[path_idx], row[path_idx]
            for _ in range(depth):
                column = self.column[alt_node]
                value = np.where(column == ablated_col, 0, features[column, row])
                alt_node = self.left[alt_node] + (value > self.threshold[alt_node])
            np.add.at(
                deltas,
                (pair[path_idx], ablated_col),
                self.leaf_value[alt_node] - self.leaf_value[node[path_idx]],
            )
        return deltas

    def _full_trees(self, model: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pad a model's trees to perfect binary trees for ``add_leaves``, replicating leaves down to the last level."""
        levels = [
            self.roots[None, self.first_tree[model] :][:, : self.tree_counts[model]]
        ]
        for _ in range(self.depths[model]):
            left = self.left[levels[-1]]
            levels.append(
                np.stack([left, left + (left != levels[-1])], axis=1).reshape(
                    2 * len(left), -1
                )
            )
        splits = np.concatenate(levels[:-1])
        return (
            self.column[splits],
            self.threshold[splits],
            self.leaf_value.take(levels[-1].T),
        )

    def _starts(
        self, models: np.ndarray, all_trees: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield (pair indices, root nodes, max depth) batches by tree count. Trees are batched unless ``all_trees``."""
        counts = self.tree_counts[models]
        for count in np.unique(counts):
            group = np.flatnonzero(counts == count)
            batch_size = (
                count
                if all_trees
                else max(_TREE_BATCH_SIZE, _TRAVERSAL_BATCH_SIZE // len(group))
            )
            for trees in np.split(
                np.arange(count), range(batch_size, count, batch_size)
            ):
                for pairs in np.array_split(
                    group,
                    min(
                        len(group), len(group) * len(trees) // _TRAVERSAL_BATCH_SIZE + 1
                    ),
                ):
                    roots = self.roots.take(
                        self.first_tree[models[pairs], None] + trees
                    )
                    yield pairs, roots.ravel(), self.depths[models[pairs]].max()
