"""Tests that feature contributions match brute-force Shapley values computed over all feature subsets."""

import math
from collections import defaultdict
from functools import cache
from itertools import combinations

import numpy as np
import pytest

from shelfcast.operators import models as model_sets
from shelfcast.plans import features_sql, forecasts, forecasts_sql
from shelfcast.plans.features_sql import FEATURE_NAMES
from tests import shop
from tests.compare import assert_tables_equal, run_sql


def reference_shapley_values(nodes, row, background):
    """Return one tree's baseline (its expected value with no known features) and its Shapley values by feature index."""

    def expected_value(node_id, coalition, rows):
        feature, threshold, left, right, leaf_value = nodes[node_id]
        if feature < 0:
            return leaf_value
        goes_left = rows[:, feature] <= threshold
        left_fraction = goes_left.mean() if len(rows) else 0.5
        left_weight = (
            float(row[feature] <= threshold) if feature in coalition else left_fraction
        )
        branches = (
            (left_weight, left, rows[goes_left]),
            (1 - left_weight, right, rows[~goes_left]),
        )
        return sum(
            weight * expected_value(child, coalition, child_rows)
            for weight, child, child_rows in branches
            if weight
        )

    coalition_value = cache(lambda coalition: expected_value(0, coalition, background))
    split_features = {node[0] for node in nodes.values() if node[0] >= 0}
    shapley_values = np.zeros(len(row))
    for feature in split_features:
        for size in range(len(split_features)):
            for coalition in map(
                frozenset, combinations(split_features - {feature}, size)
            ):
                marginal_contribution = coalition_value(
                    coalition | {feature}
                ) - coalition_value(coalition)
                shapley_values[feature] += marginal_contribution / (
                    len(split_features) * math.comb(len(split_features) - 1, size)
                )
    return coalition_value(frozenset()), shapley_values


@pytest.fixture(scope="module")
def few_features(tmp_path_factory):
    """Restrict the test trees to five features, so that paths repeat features and all subsets can be enumerated."""
    headers, nodes = shop.models()
    feature_names = [
        "lag_1",
        "shelf_facings",
        "dayofweek",
        "item_id",
        "lag_2",
        "sell_price",
    ]
    headers = [
        (*header[:-1], feature_names[index % 2 :] + feature_names[: index % 2])
        for index, header in enumerate(headers)
    ]
    nodes = [
        (*node[:3], node[3] % 5 if node[3] >= 0 else -1, *node[4:]) for node in nodes
    ]
    tables = {
        "saved_models": shop.table("saved_models", headers),
        "model_nodes": shop.table("model_nodes", nodes),
    }
    return (
        shop.write(tmp_path_factory.mktemp("few_features"), **tables),
        {row[0]: row for row in headers},
        nodes,
    )


def test_contributions_are_exact_shapley_values(spark, few_features):
    input_dir, headers, nodes = few_features
    trees = defaultdict(lambda: defaultdict(dict))
    for model_id, tree, node_id, *node in nodes:
        trees[model_id][tree][node_id] = node
    segments_sql = "(SELECT id, store_id AS store, cat_id AS cat FROM sales_wide)"
    features_pdf = run_sql(
        input_dir,
        f"FROM ({features_sql.FEATURE_TABLE}) JOIN {segments_sql} USING (id) ORDER BY date",
    ).to_pandas()
    rows = forecasts.explain_forecast(spark, input_dir).sort("id", "step").collect()
    assert len({row.model_id for row in rows}) == 3

    for lag_2_row, lag_1_row, row in zip(
        rows[:: 3 * 28], rows[1 :: 3 * 28], rows[2 :: 3 * 28]
    ):
        _, store, cat, member, base_score, feature_names = headers[row.model_id]
        updated_features = {
            "lag_1": lag_1_row.forecast,
            "lag_2": lag_2_row.forecast,
            "dayofweek": row.date.weekday(),
        }
        instance_pdf = (
            features_pdf[features_pdf.id == row.id].tail(1).assign(**updated_features)
        )
        segment_pdf = features_pdf[
            (features_pdf.store == store) & (features_pdf.cat == cat) | (member == 0)
        ]
        (instance,), background = (
            pdf.reindex(columns=feature_names).fillna(0).to_numpy()
            for pdf in (instance_pdf, segment_pdf)
        )
        baselines, shapley_values = zip(
            *(
                reference_shapley_values(tree, instance, background)
                for tree in trees[row.model_id].values()
            )
        )
        assert row.baseline == pytest.approx(base_score + sum(baselines), abs=1e-12)
        np.testing.assert_allclose(row.contributions, sum(shapley_values), atol=1e-12)


@pytest.mark.parametrize("broadcast_nodes", [10**6, 10])
def test_contributions_sum_to_batch_forecast(
    spark, shop_dir, monkeypatch, broadcast_nodes
):
    monkeypatch.setattr(model_sets, "MAX_BROADCAST_SEGMENT_NODES", broadcast_nodes)
    explanations = forecasts.explain_forecast(spark, shop_dir).toArrow()
    expected = run_sql(shop_dir, forecasts_sql.BATCH_FORECAST).drop_columns("units")
    assert_tables_equal(explanations.select(expected.column_names), expected)
    pdf = explanations.to_pandas()
    assert set(pdf.contributions.map(len)) == {len(FEATURE_NAMES), 46}
    np.testing.assert_allclose(
        np.expm1(np.exp(pdf.baseline + pdf.contributions.map(sum))).clip(0, 50),
        pdf.forecast,
    )
