"""Expressions on a series' ``prices``: an array with one element per calendar week, null if the price is missing."""

from collections import Counter

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.history import total
from shelfcast.functions.timeline import Timeline
from shelfcast.settings import FeatureSettings


def empty_prices(timeline: Timeline) -> str:
    """Return SQL for an all-null ``prices`` array, for series with no price data."""
    return f"array_repeat(double(NULL), {len(timeline.weeks)})"


def lagged_price(
    timeline: Timeline, lag: int = 0, prices_col: str = "prices"
) -> Column:
    """Return the price ``lag`` days before the row's ``date``."""
    return F.get(prices_col, timeline.week_position(lag))


def price_change(timeline: Timeline, lag: int, prices_col: str = "prices") -> Column:
    """Return the relative price change over ``lag`` days, or null if the earlier price is missing or 0."""
    return (
        F.try_divide(
            lagged_price(timeline, 0, prices_col),
            lagged_price(timeline, lag, prices_col),
        )
        - 1
    )


def price_features(timeline: Timeline, settings: FeatureSettings) -> dict[str, Column]:
    """Build price features from the ``date``, ``prices``, ``filled_prices`` and ``mean_price`` columns."""
    price = lagged_price(timeline)
    prices_col = "filled_prices" if settings.fill_prices else "prices"
    changes = {
        f"price_change_{lag}": price_change(timeline, lag, prices_col)
        for lag in settings.price_lags
    }
    return {
        "sell_price": price,
        "price_norm": F.try_divide(price, "mean_price"),
        **changes,
    }


def priced_day_count(timeline: Timeline, last_day: int) -> str:
    """Return SQL that counts the days with a price, up to ``last_day``."""
    return total(
        f"zip_with(prices, {_days_per_week(timeline, last_day)}, (price, days) -> nvl2(price, days, 0))"
    )


def mean_price(timeline: Timeline, last_day: int) -> str:
    """Return SQL for the mean daily price up to ``last_day``, ignoring days without a price."""
    price_sum = total(
        f"zip_with(prices, {_days_per_week(timeline, last_day)}, (price, days) -> price * days)",
        "0D",
    )
    return f"try_divide({price_sum}, {priced_day_count(timeline, last_day)})"


def _days_per_week(timeline: Timeline, last_day: int) -> str:
    day_counts = Counter(timeline.week_keys[:last_day])
    return f"array({', '.join(str(day_counts[week]) for week in timeline.weeks)})"
