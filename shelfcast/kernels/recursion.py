"""Recursive multi-step forecasting for a batch of series: each day's prediction feeds the next day's features."""

from collections.abc import Callable, Collection

import numpy as np
import pyarrow as pa

from shelfcast.kernels.arrow import to_matrix, to_list_array
from shelfcast.kernels.vectors import FeatureVectorizer, explode_days


def forecast_batch(
    series: pa.RecordBatch,
    predict: Callable[[np.ndarray, np.ndarray], np.ndarray],
    vectorizer: FeatureVectorizer,
    dynamic_features: Collection[str] | None,
) -> pa.ListArray:
    """Forecast ``steps`` days past the origin for each row of ``prepare_forecast_inputs``, clipped to its ``cap``.

    Args:
        predict: Takes a feature matrix and the batch row indices of its leading samples, and scores those samples.
        dynamic_features: The shared features to update at each step. All other calendar and price features keep their
            values at the origin. If None, all of them are updated.
    """
    (_, origins), steps, caps = (
        explode_days(series),
        series["steps"].to_numpy(),
        series["cap"].to_numpy(),
    )
    # Sort by descending horizon so that the active series always form a prefix.
    order = np.argsort(-steps, kind="stable")
    lookback = vectorizer.settings.lookback
    features = vectorizer.without_sales(series, order, origins[order])
    # Store one row per day so that each step reads its lags and rolling windows without copying.
    sales = np.empty((lookback + steps.max(), len(order)))
    sales[:lookback] = to_matrix(series["history"])[order].T

    for step, day_idx in enumerate(range(lookback, len(sales)), start=1):
        rows = order[: np.count_nonzero(steps >= step)]
        days, active_sales = origins[rows] + step, sales[:, : len(rows)]
        if dynamic_features is None:
            updates = vectorizer.of_day(days) | vectorizer.of_prices(series, rows, days)
        else:
            updates = {
                name: vectorizer.by_day[name].take(days) for name in dynamic_features
            }
        vectorizer.fill(
            features,
            updates | vectorizer.looking_back(active_sales[day_idx::-1].__getitem__),
        )
        with np.errstate(over="ignore"):
            active_sales[day_idx] = np.expm1(predict(features, rows)).clip(
                0, caps[rows]
            )

    forecasts = sales[lookback:].T[np.argsort(order)]
    return to_list_array(forecasts[np.arange(steps.max()) < steps[:, None]], steps)
