"""Tests that lookup-based Shapley values match the per-row computation."""

import numpy as np
import pytest

from shelfcast.kernels import shapley
from tests.forests import make_random_features, make_random_forest


@pytest.mark.parametrize("depth", [0, 1, 6])
def test_large_batch_uses_lookup_and_matches_per_row_values(monkeypatch, depth):
    rng = np.random.default_rng(depth)
    forest = make_random_forest(rng, [(20, depth)])
    features = make_random_features(rng, 600)
    expected = np.vstack(
        [shapley.explain(forest, 0, batch)[1] for batch in np.hsplit(features, 6)]
    )
    monkeypatch.delattr(shapley, "_row_by_row")
    baseline, shap_values = shapley.explain(forest, 0, features)
    np.testing.assert_allclose(shap_values, expected, rtol=0, atol=1e-12)
    margins = forest.margins(features, np.arange(600), np.zeros(600, int))
    np.testing.assert_allclose(
        baseline + shap_values.sum(axis=1), margins, rtol=0, atol=1e-11
    )
