"""Prediction intervals based on the quantiles of historical forecast errors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.scratch import materialize

# Accuracy of percentile_approx: the relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def compute_error_quantiles(
    backtest_df: DataFrame, group_cols: Sequence[str], coverage: float
) -> DataFrame:
    """Return each group's ``error_count`` and the ``low_error`` and ``high_error`` bounding the central ``coverage``.

    The error is ``ln(1 + sales) - ln(1 + forecast)``, computed for rows with known sales. Each task builds quantile
    sketches locally and only the sketches are shuffled, so groups can be arbitrarily large.
    """
    if not 0 < coverage < 1:
        raise ValueError("coverage must lie strictly between 0 and 1")
    errors_df = backtest_df.filter("sales >= 0").selectExpr(
        *group_cols, "log1p(sales) - log1p(forecast) AS error"
    )
    quantiles = F.percentile_approx(
        "error", [(1 - coverage) / 2, (1 + coverage) / 2], _PERCENTILE_ACCURACY
    )
    stats_df = errors_df.groupBy(*group_cols).agg(
        F.count("*").alias("error_count"), quantiles.alias("limits")
    )
    return stats_df.selectExpr(
        *group_cols, "error_count", "limits[0] AS low_error", "limits[1] AS high_error"
    )


def with_prediction_intervals(
    forecasts_df: DataFrame, quantiles_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join the output of ``compute_error_quantiles`` and add ``lower_bound`` and ``upper_bound`` in sales units.

    The bounds are null for groups with no historical errors.
    """
    bound_exprs = (
        f"nvl2({error_col}, greatest((1 + forecast) * exp({error_col}) - 1, 0D), NULL) AS {bound_col}"
        for error_col, bound_col in (
            ("low_error", "lower_bound"),
            ("high_error", "upper_bound"),
        )
    )
    return (
        forecasts_df.join(materialize(quantiles_df), list(group_cols), "left")
        .fillna(0, "error_count")
        .selectExpr("*", *bound_exprs)
    )
