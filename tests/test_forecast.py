"""Tests for scoring, blending and forecasting, using models small enough to verify by hand."""

import math
import re
from types import SimpleNamespace

import numpy as np
import pytest

from shelfcast.functions.scores import blend, daily_average, score_to_units, whole_units
from shelfcast.operators import models as model_sets
from shelfcast.operators import scoring as scorer
from shelfcast.operators.predictors import forecast_with_predictor
from shelfcast.plans import forecasts, forecasts_sql, scoring, scoring_sql
from shelfcast.plans.common import load_features
from shelfcast.settings import FeatureSettings, ForecastSettings, Settings
from shelfcast.sources.inputs import Inputs
from tests import shop
from tests.compare import assert_tables_equal, get_physical_plan, run_sql


def units_to_margin(units: float) -> float:
    return math.log(math.log1p(units))


def write_single_model_inputs(directory, nodes, base_score=0.0) -> str:
    return shop.write(
        directory,
        sales_wide=shop.make_sales_table({("S_2", "tea"): [2, 4]}),
        saved_models=shop.table(
            "saved_models", [(7, None, None, 0, base_score, ["lag_1"])]
        ),
        model_nodes=shop.table("model_nodes", [(7, 1, *node) for node in nodes]),
    )


def test_forecast_is_recursive_and_capped(spark, tmp_path):
    splits = [(0, 0, 4.0, 1, 2, 0.0), (2, 0, 11.0, 3, 4, 0.0), (4, 0, 20.0, 5, 6, 0.0)]
    leaves = [
        (node, -1, 0.0, -1, -1, units_to_margin(units))
        for node, units in [(1, 10.4), (3, 99), (5, 1), (6, 7)]
    ]
    settings = Settings(forecast=ForecastSettings(horizon=4, cap=20))
    forecast_df = forecasts.batch_forecast(
        spark, write_single_model_inputs(tmp_path, splits + leaves), settings=settings
    ).sort("step")
    assert [(round(row.forecast, 9), row.units) for row in forecast_df.collect()] == [
        (10.4, 10),
        (20, 20),
        (1, 1),
        (10.4, 10),
    ]


def test_forecast_accepts_custom_predictor(spark, tmp_path):
    predictor = SimpleNamespace(
        features=["lag_2", "unknown", "lag_1"],
        predict=lambda rows: np.log1p(rows @ [1, 9, 2]),
    )
    features = load_features(
        Inputs(spark, write_single_model_inputs(tmp_path, [])), FeatureSettings()
    )
    assert forecast_with_predictor(
        features, predictor, ForecastSettings(horizon=4)
    ).first().forecast == pytest.approx([10, 24, 50, 50])


def test_model_without_trees_predicts_base_score(spark, tmp_path):
    rows = scoring.score_global_model(
        spark, write_single_model_inputs(tmp_path, [], units_to_margin(3))
    ).collect()
    assert [row.predicted for row in rows] == pytest.approx([3, 3])


@pytest.mark.parametrize("right_child", [0, 9])
def test_malformed_trees_are_rejected(spark, tmp_path, right_child):
    input_dir = write_single_model_inputs(
        tmp_path, [(0, 0, 1.0, 1, right_child, 0.0), (1, -1, 0.0, -1, -1, 0.5)]
    )
    with pytest.raises(ValueError, match="do not form trees"):
        scoring.score_global_model(spark, input_dir)


def test_scores_are_blended_before_conversion_to_units(spark):
    scores_df = spark.sql(
        "SELECT ln(4) AS global_score, explode(array(ln(9), NULL)) AS local_score"
    )
    assert [
        row[0] for row in scores_df.selectExpr(blend(0.5)).collect()
    ] == pytest.approx([5, 3])


def test_units_are_non_negative_and_round_half_to_even(spark):
    values_df = spark.sql(
        "SELECT explode(array(-1.2D, 0.5D, 1.5D, 2.5D, NULL)) AS value"
    )
    assert [row[0] for row in values_df.selectExpr(whole_units("value")).collect()] == [
        0,
        0,
        2,
        2,
        None,
    ]
    assert [row[0] for row in values_df.selectExpr(score_to_units("value")).collect()][
        ::4
    ] == [0, None]
    averages_df = spark.range(1).selectExpr(
        *(daily_average(*pair) for pair in [(17, 4), (3, 20), (1, 20), (2, 3)])
    )
    assert averages_df.first() == (4.2, 0.2, 0.0, 0.7)


def test_known_future_forecast_requires_calendar_to_cover_horizon(spark, shop_dir):
    with pytest.raises(ValueError, match="calendar ends"):
        forecasts.forecast_with_known_future(
            spark, shop_dir, Settings(forecast=ForecastSettings(horizon=36))
        )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (scoring.blend_predictions, scoring_sql.BLENDED_SCORES),
        (scoring.validation_loss_curves, scoring_sql.LOSS_CURVES),
        (forecasts.forecast_step_stats, forecasts_sql.STEP_STATS),
    ],
    ids=["blend", "losses", "forecast"],
)
def test_models_too_large_to_broadcast_give_the_same_results(
    spark, shop_dir, monkeypatch, job, sql
):
    monkeypatch.setattr(model_sets, "MAX_BROADCAST_NODES", 10)
    monkeypatch.setattr(scorer, "SERIES_PER_MODEL_COPY", 1)
    result_df = job(spark, shop_dir)
    assert "FlatMapCoGroupsInArrow" in get_physical_plan(result_df)
    assert_tables_equal(result_df, run_sql(shop_dir, sql))


def test_global_model_within_broadcast_limit_is_not_replicated_per_segment(
    spark, shop_dir, monkeypatch
):
    (global_header, *_), nodes = shop.models()
    monkeypatch.setattr(
        model_sets,
        "MAX_BROADCAST_NODES",
        sum(node[0] == global_header[0] for node in nodes),
    )
    result_df = forecasts.forecast_step_stats(spark, shop_dir)
    assert re.search(
        r"FlatMapCoGroupsInArrow.*NOT \(member#\d+ = 0\)",
        get_physical_plan(result_df),
        re.DOTALL,
    )
    assert_tables_equal(result_df, run_sql(shop_dir, forecasts_sql.STEP_STATS))
    assert_tables_equal(
        scoring.validation_loss_curves(spark, shop_dir),
        run_sql(shop_dir, scoring_sql.LOSS_CURVES),
    )
    assert_tables_equal(
        scoring.feature_importance(spark, shop_dir),
        run_sql(shop_dir, scoring_sql.FEATURE_ABLATION),
    )
