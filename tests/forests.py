"""Random model generators for the tree kernel tests."""

import numpy as np
import pyarrow as pa

from shelfcast.kernels.forest import Forest

FEATURE_NAMES = ["a", "b", "c", "d", "e"]
NODE_FIELDS = (
    "tree",
    "node",
    "feature_index",
    "threshold",
    "left_node",
    "right_node",
    "leaf_value",
    "cover",
)


def make_random_forest(rng, shapes):
    """Build one model per (tree count, depth) pair. Some branches end early, and some split on a missing feature."""

    def build_subtree(tree, node, depth):
        cover = int(rng.integers(4))
        if not depth or rng.random() < 0.15:
            return [(tree, node, -1, 0.0, -1, -1, rng.normal(), cover)]
        split = (
            tree,
            node,
            int(rng.integers(6)),
            rng.integers(-8, 8) / 2,
            2 * node + 1,
            2 * node + 2,
            0.0,
            cover,
        )
        return [
            split,
            *build_subtree(tree, 2 * node + 1, depth - 1),
            *build_subtree(tree, 2 * node + 2, depth - 1),
        ]

    runs = [
        {
            "model_id": model_id,
            "first_tree": 1,
            "base_score": 0.5,
            "features": [*FEATURE_NAMES, "absent"],
        }
        | dict(
            zip(
                NODE_FIELDS,
                map(
                    list,
                    zip(
                        *(
                            node
                            for tree in range(num_trees)
                            for node in build_subtree(tree + 1, 0, depth)
                        )
                    ),
                ),
            )
        )
        for model_id, (num_trees, depth) in enumerate(shapes)
    ]
    return Forest.from_runs(pa.Table.from_pylist(runs)).over(FEATURE_NAMES)


def make_random_features(rng, num_rows):
    """Generate integer features, which often equal a split threshold, plus one continuous feature."""
    return np.vstack(
        [
            rng.integers(-4, 4, (len(FEATURE_NAMES) - 1, num_rows)),
            rng.normal(size=num_rows),
        ]
    )
