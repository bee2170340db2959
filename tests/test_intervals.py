"""Tests for prediction intervals derived from the quantiles of past forecast errors."""

import math

import numpy as np
import pytest

from shelfcast.operators.intervals import (
    compute_error_quantiles,
    with_prediction_intervals,
)
from shelfcast.plans import accuracy_sql, forecasts, forecasts_sql
from tests import shop
from tests.compare import assert_tables_equal, run_sql


def test_intervals_use_backtest_error_quantiles(spark, shop_dir):
    result = forecasts.forecast_intervals(spark, shop_dir).toArrow()
    common_columns = ["id", "date", "step", "forecast"]
    assert_tables_equal(
        result.select(common_columns),
        run_sql(shop_dir, forecasts_sql.BATCH_FORECAST).select(common_columns),
    )

    intervals_pdf = result.to_pandas().merge(
        run_sql(shop_dir, "SELECT id, dept_id FROM sales_wide").to_pandas()
    )
    grouped_errors = (
        run_sql(shop_dir, accuracy_sql.PAST_FORECAST_ERRORS)
        .to_pandas()
        .groupby(["dept_id", "step"])
        .error
    )
    for group_key, group in intervals_pdf.groupby(["dept_id", "step"]):
        errors = grouped_errors.get_group(group_key).to_numpy()
        assert set(group.error_count) == {len(errors)}
        for column, probability in (("low_error", 0.1), ("high_error", 0.9)):
            (quantile,) = set(group[column])
            assert np.abs(errors - quantile).min() < 1e-9
            assert (
                np.mean(errors < quantile - 1e-9) - 1e-9
                <= probability
                <= np.mean(errors <= quantile + 1e-9) + 1e-9
            )


def test_bounds_match_hand_computed_values(spark):
    # With a forecast of 4 and sales of 0 to 9, (1 + sales) / (1 + forecast) ranges from 1/5 to 10/5.
    backtest_rows = [
        *(("a", sales, 4.0) for sales in (*range(10), None, -1)),
        ("b", None, 1.0),
    ]
    quantiles_df = compute_error_quantiles(
        spark.createDataFrame(backtest_rows, "pool string, sales int, forecast double"),
        ["pool"],
        0.8,
    )
    forecast_df = spark.createDataFrame(
        [("a", 1.0), ("a", 49.0), ("b", 2.0)], "pool string, forecast double"
    )
    small, large, unmatched = (
        with_prediction_intervals(forecast_df, quantiles_df, ["pool"])
        .sort("pool", "forecast")
        .collect()
    )
    assert small[2:] == pytest.approx((10, math.log(0.2), math.log(1.8), 0, 2.6))
    assert (large.lower_bound, large.upper_bound) == pytest.approx((9, 89))
    assert unmatched[2:] == (0, None, None, None, None)


def test_bounds_are_null_when_history_is_too_short_to_backtest(spark, tmp_path):
    input_dir = shop.write(
        tmp_path, sales_wide=shop.make_sales_table(shop.make_sales_histories(days=20))
    )
    intervals_pdf = forecasts.forecast_intervals(spark, input_dir).toPandas()
    assert (
        len(intervals_pdf) == 28 * len(shop.SERIES)
        and intervals_pdf.forecast.notna().all()
    )
    assert (intervals_pdf.error_count == 0).all() and intervals_pdf[
        ["lower_bound", "upper_bound"]
    ].isna().all(axis=None)
