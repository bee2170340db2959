"""Tests that forecast steps read lags in place and that rounded units are summed with codegen expressions."""

import numpy as np
import pyarrow as pa

from shelfcast.functions.scores import whole_units
from shelfcast.kernels.recursion import forecast_batch
from shelfcast.kernels.vectors import FeatureVectorizer
from shelfcast.operators.series import sum_arrays
from shelfcast.settings import FeatureSettings
from tests.compare import get_physical_plan


def test_recursive_forecast_handles_mixed_horizons_without_per_cell_lookups(
    monkeypatch,
):
    monkeypatch.delattr(FeatureVectorizer, "cells")
    feature_names = ["lag_3", "rmean_2", "rstd_2", "sell_price", "price_norm", "store"]
    settings = FeatureSettings(lags=(3,), windows=(2,), gap=1, price_lags=())
    vectorizer = FeatureVectorizer(
        feature_names, ["store"], {}, np.zeros(20, int), settings
    )
    histories = [[1, 2, 4], [None, 0, 6], [9, 9, 9]]
    horizons = [2, 4, 3]
    common_fields = {
        "days": [5],
        "prices": [1.0],
        "filled_prices": [1.0],
        "mean_price": 1.0,
        "fixed": [0.0],
        "cap": 20.0,
    }
    series = pa.RecordBatch.from_pylist(
        [
            common_fields | {"history": history, "steps": n}
            for history, n in zip(histories, horizons)
        ]
    )
    actual = forecast_batch(
        series,
        lambda columns, rows: np.log1p(columns[0] + columns[1])[: len(rows)],
        vectorizer,
        [],
    )
    for forecast, expected in zip(
        actual.to_pylist(), [[4, 6], [3, 4.5, 9.75, 10.125], [18, 20, 20]], strict=True
    ):
        np.testing.assert_allclose(forecast, expected, rtol=1e-12)


def test_sum_arrays_rounds_elements_first_without_higher_order_functions(spark):
    rows = [(1, [0.5, 1.5, -3.0] * 6), (1, [2.5, 0.6]), (1, [0.4, None, 7.0])]
    sums_df = sum_arrays(
        spark.createDataFrame(rows, "key int, units array<double>"),
        ["key"],
        ["units"],
        whole_units,
    )
    assert sums_df.first().units == [2, 3, 7] + [0, 2, 0] * 5
    assert "lambdafunction" not in get_physical_plan(sums_df)
