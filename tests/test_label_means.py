"""Tests that group means are computed with codegen expressions for any history length."""

import pytest

from shelfcast.operators.features import compute_group_means
from tests.compare import get_physical_plan


@pytest.mark.parametrize("last_day", [0, 1, 16, 17, 50])
def test_means_include_all_non_null_days_without_higher_order_functions(
    spark, last_day
):
    rows = [
        ("a", [None if day % 5 == 3 else day for day in range(40)]),
        ("a", [2**31 - 1] * 40),
        ("b", [None] * 40),
    ]
    means_df = compute_group_means(
        spark.createDataFrame(rows, "store_id string, history array<int>"),
        ["store_id"],
        last_day,
    )
    non_null_sales = [
        units
        for _, history in rows
        for units in history[:last_day]
        if units is not None
    ]
    expected = {
        "a": sum(non_null_sales) / len(non_null_sales) if non_null_sales else None,
        "b": None,
    }
    assert {row.label: row.mean_sales for row in means_df.collect()} == expected
    assert "lambdafunction" not in get_physical_plan(means_df)
