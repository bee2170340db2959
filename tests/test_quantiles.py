"""Tests for computing quantile cut points of multiple columns in a single pass."""

from shelfcast.operators.demand import quantile_cuts
from tests.compare import get_physical_plan


def test_quantile_cuts_are_exact_on_small_input_and_avoid_expand(spark):
    df = spark.range(10, numPartitions=3).selectExpr(
        "nullif(id, 9) AS x", "double(NULL) AS empty", "7 AS flat"
    )
    cuts_df = quantile_cuts(df, df.columns, bins=3, rank_error=0.001)
    assert sorted(cuts_df.collect()) == [
        ("flat", 1, 10, 7),
        ("flat", 2, 10, 7),
        ("x", 1, 9, 2),
        ("x", 2, 9, 5),
    ]
    assert "Expand" not in get_physical_plan(cuts_df)
