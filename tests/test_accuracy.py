"""Tests for scaled error metrics against hand-computed values."""

import math

import pytest
from shelfcast.plans.accuracy import wrmsse_score
from shelfcast.plans.panel import temporal_split


def test_wrmsse_accepts_predictions_keyed_by_date(spark, shop_dir):
    perfect_predictions = (
        temporal_split(spark, shop_dir)
        .filter("split = 'valid2'")
        .selectExpr("id", "date", "sales AS predicted")
    )
    assert wrmsse_score(spark, shop_dir, predictions=perfect_predictions).first() == (
        0,
        0,
        16,
        3,
    )
