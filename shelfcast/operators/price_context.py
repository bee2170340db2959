"""Weekly price features relative to department and category means, and to the series' own price range."""

from pyspark.sql import DataFrame

from shelfcast.functions.timeline import Timeline
from shelfcast.operators.layout import disable_broadcast, salted_join
from shelfcast.operators.series import sum_arrays
from shelfcast.sources.schemas import SEGMENT_KEY
from shelfcast.sources.scratch import checkpoint

_DEPARTMENT_KEY = [*SEGMENT_KEY, "dept_id"]


def with_relative_prices(series_df: DataFrame) -> DataFrame:
    """Add the ratio of each weekly price to the mean non-null price of its department and category in the same store.

    Elements of ``weekly_dept_relative`` and ``weekly_cat_relative`` are null if the price is missing or the mean is 0.
    Prices are pre-aggregated before the shuffle, and the join is salted to avoid skew from large departments.
    """
    flagged_df = series_df.selectExpr(
        "*", "transform(prices, price -> nvl2(price, 1, 0)) AS listed"
    )
    dept_sums_df = checkpoint(
        sum_arrays(flagged_df, _DEPARTMENT_KEY, ["prices", "listed"])
    )
    mean_expr = _array_divide_expr("prices", "listed")
    cat_means_df = sum_arrays(
        dept_sums_df, SEGMENT_KEY, ["prices", "listed"]
    ).selectExpr(*SEGMENT_KEY, f"{mean_expr} AS cat_means")
    means_df = dept_sums_df.selectExpr(
        *_DEPARTMENT_KEY, f"{mean_expr} AS dept_means"
    ).join(disable_broadcast(cat_means_df), SEGMENT_KEY)
    ratio_exprs = (
        f"{_array_divide_expr('prices', f'{level}_means')} AS weekly_{level}_relative"
        for level in ("dept", "cat")
    )
    return salted_join(series_df, means_df, _DEPARTMENT_KEY, "id").selectExpr(
        *series_df.columns, *ratio_exprs
    )


def with_scaled_prices(
    series_df: DataFrame, timeline: Timeline, last_day: int
) -> DataFrame:
    """Add ``weekly_price_scaled``: prices min-max scaled to the range observed up to ``last_day``.

    Later prices may scale to values outside [0, 1]. All elements are null if the min and max are equal or unknown.
    """
    past_prices = f"slice(prices, 1, {len(set(timeline.week_keys[:last_day]))})"
    scaled_expr = "transform(prices, price -> try_divide(price - lowest, highest - lowest)) AS weekly_price_scaled"
    min_max_df = series_df.selectExpr(
        "*",
        f"array_min({past_prices}) AS lowest",
        f"array_max({past_prices}) AS highest",
    )
    return min_max_df.selectExpr(*series_df.columns, scaled_expr)


def _array_divide_expr(numerators: str, denominators: str) -> str:
    return f"zip_with({numerators}, {denominators}, (top, bottom) -> try_divide(top, bottom))"
