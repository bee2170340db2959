"""Tests for the query plan properties that let jobs scale to large and skewed data."""

import re

import numpy as np
import pytest

from shelfcast.operators.feed import validate_reports
from shelfcast.operators.layout import salted_join
from shelfcast.operators.series import sum_arrays
from shelfcast.plans import accuracy, features, forecasts, hierarchy, panel
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.scratch import checkpoint
from tests.compare import get_physical_plan

HOT_KEY_ROWS = 10_000


@pytest.mark.parametrize(
    "job",
    [
        panel.build_daily_panel,
        features.rolling_features,
        features.price_features,
        features.training_matrix,
    ],
)
def test_daily_rows_avoid_shuffle_sort_and_python_udfs(spark, shop_dir, job):
    plan = get_physical_plan(job(spark, shop_dir))
    assert not re.search("Exchange|Sort|Window", plan[: plan.index("Generate")])
    assert not re.search("Python|Arrow", plan)


def test_forecast_runs_in_single_pass_without_shuffle(spark, shop_dir):
    plan = get_physical_plan(forecasts.long_horizon_forecast(spark, shop_dir))
    assert plan.count("MapInArrow") == 1 and "Exchange hashpartitioning" not in plan


def test_top_items_limit_is_applied_before_shuffle(spark, shop_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(forecasts.top_forecast_items(spark, shop_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [panel.segment_eligibility, accuracy.series_weights, hierarchy.hierarchy_weights],
)
def test_eligibility_and_weight_jobs_avoid_cross_joins(spark, shop_dir, job):
    assert not re.search(
        "Cartesian|NestedLoop", get_physical_plan(job(spark, shop_dir))
    )


def test_unused_day_columns_are_pruned(spark, shop_dir, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "100000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )
    assert (
        len(
            re.findall(
                r"d_\d+:int",
                get_physical_plan(features.next_step_features(spark, shop_dir)),
            )
        )
        == 112
    )
    assert (
        len(
            re.findall(
                r"d_\d+:int",
                get_physical_plan(panel.missing_price_stats(spark, shop_dir)),
            )
        )
        == 0
    )


def test_sum_arrays_is_elementwise_for_any_length(spark):
    rows = [
        (length, [float(i * factor) for i in range(length)])
        for length in (1, 16, 17, 50)
        for factor in (1, 2)
    ]
    df = spark.createDataFrame(
        [*rows, (1, [None])], "length_of int, cells array<double>"
    )
    sums = dict(sum_arrays(df, ["length_of"], ["cells"]).collect())
    assert sums == {
        length: (3.0 * np.arange(length)).tolist() for length in (1, 16, 17, 50)
    }


def test_salted_join_spreads_hot_key_across_partitions(spark, unmerged_partitions):
    skewed_df = spark.range(4000).selectExpr("id", "if(id < 3900, 0, id) AS key")
    joined_df = salted_join(
        skewed_df,
        spark.range(3950).selectExpr("id AS key", "-id AS value"),
        ["key"],
        "id",
    )
    result_pdf = joined_df.selectExpr(
        "id", "key + value AS zero", "spark_partition_id() AS task"
    ).toPandas()
    assert sorted(result_pdf.id) == list(range(3950)) and not result_pdf.zero.any()
    assert result_pdf.task.value_counts().max() < 2000


def has_skew_split(df, expected_rows: int) -> bool:
    assert len(df.toArrow()) == expected_rows
    return "skew=true" in get_physical_plan(df)


def test_validate_reports_splits_skewed_partitions(spark, shop_dir, nothing_is_small):
    inputs = Inputs(spark, shop_dir)
    feed_df = checkpoint(
        spark.range(HOT_KEY_ROWS).selectExpr(
            "id AS report_id",
            "'S_2' AS store_id",
            "'tea' AS item_id",
            "DATE'2016-01-01' AS date",
            "1 AS sales",
        )
    )
    assert has_skew_split(
        validate_reports(feed_df, inputs.sales_wide, inputs.timeline), HOT_KEY_ROWS
    )


def test_rolling_stddev_uses_multiplication_instead_of_pow(spark, shop_dir):
    plan = get_physical_plan(features.rolling_features(spark, shop_dir))
    assert "SQRT" in plan and "POWER" not in plan
