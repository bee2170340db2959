"""Tests for demand analyses, backtests and reports on datasets small enough to verify by hand."""

import logging
import math

import pytest

from shelfcast.plans import accuracy, demand, panel, requests
from shelfcast.settings import ForecastSettings, Settings
from tests import shop

TWO_DAY_HORIZON_SETTINGS = Settings(forecast=ForecastSettings(horizon=2))


@pytest.fixture(scope="module")
def always_three(tmp_path_factory):
    """Write one six-day series, priced only on the last two days, and a model that always predicts 3 units."""
    return shop.write(
        tmp_path_factory.mktemp("always_three"),
        sales_wide=shop.make_sales_table({("S_2", "tea"): [1, 3, 1, 3, 5, 2]}),
        sell_prices=shop.table(
            "sell_prices", [("S_2", "tea", shop.day_to_week_key(5), 1.0)]
        ),
        saved_models=shop.table(
            "saved_models", [(7, None, None, 0, math.log(math.log(4)), ["lag_1"])]
        ),
        model_nodes=shop.table("model_nodes", []),
        forecast_requests=shop.table(
            "forecast_requests", shop.make_requests([shop.body(5, horizon=2)])
        ),
    )


def test_event_uplift_uses_non_event_days_as_baseline(spark, tmp_path):
    # The "Fair" event falls on day 9.
    sales = {("S_2", "tea"): [1] * 8 + [9, 1], ("S_10", "tea"): [3] * 8 + [None, 3]}
    (row,) = demand.event_uplift(
        spark, shop.write(tmp_path, sales_wide=shop.make_sales_table(sales))
    ).collect()
    assert row == ("Fair", "XA", "FOOD", 1, 9, 2, 4.5)


def test_benefit_day_uplift_uses_same_weekday_as_baseline(spark, tmp_path):
    # Days 1 and 8 are Tuesdays, and only day 1 is a benefit day in this state.
    input_dir = shop.write(
        tmp_path,
        sales_wide=shop.make_sales_table({("S_2", "tea"): [6, 0, 0, 0, 0, 0, 0, 4]}),
    )
    by_weekday = {
        row.weekday: row[3:]
        for row in demand.benefit_day_uplift(spark, input_dir).collect()
    }
    assert by_weekday["Tuesday"] == (1, 1, 6, 4, 1.5) and by_weekday["Wednesday"] == (
        0,
        1,
        None,
        0,
        None,
    )


def test_elasticity_ignores_differences_between_stores(spark, tmp_path):
    # In both stores the price doubles on day 5, and 1 + sales falls to a quarter.
    sales = {("S_2", "tea"): [7] * 4 + [1] * 3, ("S_10", "tea"): [39] * 4 + [9] * 3}
    prices = [
        (store, "tea", shop.day_to_week_key(day), base_price * factor)
        for store, base_price in (("S_2", 1.0), ("S_10", 5.0))
        for day, factor in ((1, 1), (5, 2))
    ]
    input_dir = shop.write(
        tmp_path,
        sales_wide=shop.make_sales_table(sales),
        sell_prices=shop.table("sell_prices", prices),
    )
    assert demand.price_elasticity(spark, input_dir).first() == (
        "tea",
        14,
        2,
        pytest.approx(-2),
    )


def test_backtest_scales_errors_by_history_up_to_each_origin(spark, always_three):
    rows = (
        accuracy.rolling_origin_backtest(spark, always_three, TWO_DAY_HORIZON_SETTINGS)
        .sort("origin")
        .collect()
    )
    assert [row.origin for row in rows] == [shop.day_to_date(2), shop.day_to_date(4)]
    assert [row.wrmsse**2 for row in rows] == pytest.approx([2 / 4, 2.5 / 4])
    assert [row.naive_wrmsse**2 for row in rows] == pytest.approx([0, 8.5 / 4])


def test_errors_are_grouped_by_forecast_step(spark, always_three):
    first, second = (
        accuracy.error_by_step(spark, always_three, TWO_DAY_HORIZON_SETTINGS)
        .sort("step")
        .collect()
    )
    assert first[1:] == pytest.approx((1, 1, 5, 3, 2, 2)) and second[
        1:
    ] == pytest.approx((2, 1, 2, 3, 1, 1))


def test_report_includes_prior_history_and_forecast(spark, always_three):
    (row,) = requests.forecast_report(spark, always_three).collect()
    assert (row.history, row.predicted, row.forecast) == (
        [1, 3, 1, 3],
        pytest.approx([3] * 4),
        [3, 3],
    )
    assert (len(row.dates), row.total, row.daily_avg, row.peak) == (6, 6, 3, 3)


def test_build_daily_panel_logs_missing_price_count(spark, always_three, caplog):
    with caplog.at_level(logging.INFO, "shelfcast"):
        panel.build_daily_panel(spark, always_three)
    (counts,) = (
        record.args for record in caplog.records if record.name == panel.__name__
    )
    assert list(counts.values())[:2] == [6, 4]
