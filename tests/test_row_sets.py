"""Tests that set-based tree traversal matches per-row traversal."""

import numpy as np

from shelfcast.kernels.forest import Forest
from tests.forests import make_random_features, make_random_forest


def test_models_with_many_shallow_trees_skip_per_row_traversal_with_same_margins(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    forest = make_random_forest(rng, [(130, 8), (200, 3), (5, 4), (130, 0), (130, 9)])
    features = make_random_features(rng, 3000)
    row_indices = rng.integers(3000, size=12_001)
    model_indices = rng.choice(5, len(row_indices), p=[0.15, 0.5, 0.05, 0.05, 0.25])
    expected = forest.base_scores[model_indices]
    for pair_indices, leaves in forest.walk(features, row_indices, model_indices):
        expected[pair_indices] += forest.leaf_value[leaves].sum(axis=1)

    walked_models, walk = set(), Forest.walk
    monkeypatch.setattr(
        Forest,
        "walk",
        lambda *args, **kwargs: walked_models.update(args[3]) or walk(*args, **kwargs),
    )
    np.testing.assert_allclose(
        forest.margins(features, row_indices, model_indices),
        expected,
        rtol=0,
        atol=1e-12,
    )
    assert walked_models == {2, 3, 4}
