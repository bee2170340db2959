"""Tests that boosting produces the same trees regardless of partitioning or interruptions."""

import re
from dataclasses import replace

import numpy as np
import pytest

from shelfcast.kernels.arrow import serialize_arrays
from shelfcast.operators import reduction
from shelfcast.plans.common import load_features
from shelfcast.settings import DEFAULTS, BoostingSettings
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.scratch import checkpoint
from tests import shop

SMALL_MODEL_SETTINGS = BoostingSettings(
    learning_rate=0.4, max_rounds=3, max_leaves=16, min_leaf_rows=20
)
TRAIN_END = shop.NUM_DAYS - 56
VALID_END = shop.NUM_DAYS - 28


def collect_trees(boosting_result):
    return {
        (row.fit, row.round): [
            (*node[:3], round(node.value, 12), *node[4:]) for node in row.nodes
        ]
        for row in boosting_result.rounds.collect()
    }


@pytest.fixture(scope="module")
def features(spark, shop_dir):
    return load_features(Inputs(spark, shop_dir), DEFAULTS.training_features)


def test_histogram_reduction_limits_fan_in_per_task(spark, monkeypatch):
    monkeypatch.setattr(reduction, "FAN_IN", 7)
    max_fan_ins = []
    original_per_key = reduction._per_key

    def spy_per_key(parts, tasks, finish):
        checkpointed_df = checkpoint(parts)
        max_fan_ins.append(
            np.bincount(checkpointed_df.toArrow()["key"].to_numpy() % tasks).max()
        )
        return original_per_key(checkpointed_df, tasks, finish)

    monkeypatch.setattr(reduction, "_per_key", spy_per_key)
    ones_df = spark.range(300, numPartitions=300).selectExpr(
        "0L AS key", f"X'{serialize_arrays(np.ones(3)).hex()}' AS part"
    )
    ((total,),) = reduction.reduce_and_collect(
        reduction.combine(ones_df, keys=1, senders=300), tasks=1
    ).values()
    assert total.tolist() == [300] * 3 and max_fan_ins == [7, 7, 7]
