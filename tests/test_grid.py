"""Tests that the feature grid matches the feature vectors and computes values shared across lags or within a week once."""

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.kernels.vectors import FeatureVectorizer, explode_days
from shelfcast.settings import FeatureSettings

DAYS, SERIES, SETTINGS = 420, 3, FeatureSettings()
FEATURE_NAMES = [
    *(f"lag_{lag}" for lag in SETTINGS.lags),
    *(f"{stat}_{window}" for window in SETTINGS.windows for stat in ("rmean", "rstd")),
    *(f"price_change_{lag}" for lag in SETTINGS.price_lags),
    "sell_price",
    "price_norm",
]


def inject_nulls(rng, matrix):
    return [
        [None if rng.random() < 0.02 else value for value in row]
        for row in matrix.tolist()
    ]


@pytest.mark.parametrize("first_day", [1, 130])
@pytest.mark.parametrize("unit", [1, 0.1, 200_000_001])
def test_grid_rescales_shared_values_once_and_matches_vectors_exactly(unit, first_day):
    rng, rescaled_sizes = np.random.default_rng(0), []
    prices = inject_nulls(rng, rng.integers(0, 9, (SERIES, 61)) / 4)
    columns = {
        "history": inject_nulls(rng, rng.integers(-1, 9, (SERIES, DAYS)) * unit),
        "fixed": [[0.0]] * SERIES,
    }
    columns |= {
        "prices": prices,
        "filled_prices": prices,
        "mean_price": [1.5, 0.0, None],
    }
    series = pa.record_batch(
        columns | {"days": [list(range(first_day, DAYS + 1))] * SERIES}
    )
    vectorizer = FeatureVectorizer(
        FEATURE_NAMES, [], {}, np.arange(DAYS + 1) // 7, SETTINGS
    )

    sales, feature_grids = vectorizer.grid(
        series, lambda values: rescaled_sizes.append(values.size) or 2 * values
    )
    expected = vectorizer.vectors(
        series, vectorizer.sales(series), *explode_days(series)
    )
    np.testing.assert_array_equal(
        np.reshape(feature_grids, expected.shape), 2 * expected
    )
    assert sum(rescaled_sizes) < sales.size * len(FEATURE_NAMES) / 2
