"""Tests that the training jobs produce models that generalize to held-out days."""

import logging
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from shelfcast.kernels.linear import LinearModel
from shelfcast.operators.features import is_continuous
from shelfcast.operators.linear import forecast_linear, score_linear
from shelfcast.operators.predictors import forecast_with_predictor, score_with_predictor
from shelfcast.plans import features_sql, panel_sql
from shelfcast.plans.accuracy import wrmsse_score
from shelfcast.plans.common import load_features
from shelfcast.settings import DEFAULTS, QUICK_BOOSTING, ForecastSettings, Settings
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.tables import Table
from tests import shop
from tests.compare import assert_tables_equal, get_physical_plan, run_sql

ELIGIBLE_FROM_CLAUSE = f"FROM ({panel_sql.SEGMENT_STATUS}) WHERE status = 'eligible'"


def boosting(**overrides) -> Settings:
    return Settings(boosting=replace(QUICK_BOOSTING, **overrides))


def tweedie(label, prediction):
    return np.mean(label * prediction**-0.1 / 0.1 + prediction**0.9 / 0.9)


def relative_mse(label, prediction, baseline):
    return np.mean((prediction - label) ** 2) / np.mean((baseline - label) ** 2)


@pytest.fixture(scope="module")
def chain(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def labels(chain):
    sql = f"SELECT store_id, cat_id, split, label FROM ({features_sql.TRAINING_MATRIX}) JOIN sales_wide USING (id)"
    return run_sql(chain, sql).to_pandas()


@pytest.fixture(scope="module")
def mean_label(labels):
    return labels[labels.split == "train"].label.mean()


@pytest.fixture(scope="module")
def four_weeks_earlier(chain):
    """Return log1p of the observed sales for the last 28 days, shifted forward onto the forecast dates."""
    columns = "id, store_id AS place, item_id AS product, date + 28 AS date, ln(1 + sales) AS label"
    sql = f"WITH {panel_sql.CELLS_CTE} SELECT {columns} FROM cells, extent WHERE n > last_n - 28 AND sales >= 0"
    return run_sql(chain, sql).to_pandas()


@pytest.mark.parametrize("days", [shop.NUM_DAYS, 40])
def test_linear_model_scores_and_forecasts_without_python_udfs(spark, tmp_path, days):
    input_dir = shop.write(
        tmp_path, sales_wide=shop.make_sales_table(shop.make_sales_histories(days))
    )
    features = load_features(Inputs(spark, input_dir), DEFAULTS.features)
    rng = np.random.default_rng(0)
    names = ["shelf_facings", *reversed(features.names)]
    weights = rng.uniform(-0.01, 0.03, len(names)).tolist()
    model = LinearModel(
        names,
        list(map(is_continuous, names)),
        weights,
        -0.2,
        [-0.5] * len(names),
        [6.0] * len(names),
    )
    settings = ForecastSettings(horizon=40, cap=9)
    scores_df = score_linear(features, model)
    forecast_df = forecast_linear(features, model, settings)
    assert_tables_equal(scores_df, score_with_predictor(features, model))
    assert_tables_equal(forecast_df, forecast_with_predictor(features, model, settings))
    assert forecast_df.selectExpr("min(array_min(forecast))").first()[0] < 9
    assert not re.search(
        "Python|Arrow|Exchange hash",
        get_physical_plan(scores_df) + get_physical_plan(forecast_df),
    )
