"""Builds model feature vectors from packed series.

A packed series takes a few kilobytes, versus about fifty times that as daily rows, so it is sent to the Python worker
packed and expanded where the trees run. Values match the feature table, with nulls replaced by 0.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfcast.kernels.arrow import list_lengths, to_matrix, values
from shelfcast.settings import FeatureSettings


@dataclass(frozen=True)
class FeatureVectorizer:
    """Builds matrices of shape (features, samples), where a sample is a pair of a series (a batch row) and a day.

    Attributes:
        names: Feature names, in matrix order.
        fixed: Names of the static features stored in each series' ``fixed`` array.
        by_day: Features shared by all series, each indexed by day number.
        weeks: Maps a day number to its index in a series' weekly arrays.
    """

    names: list[str]
    fixed: list[str]
    by_day: dict[str, np.ndarray]
    weeks: np.ndarray
    settings: FeatureSettings

    def sales(self, series: pa.RecordBatch, horizon: int = 0) -> np.ndarray:
        """Return the sales histories, NaN-padded by the lookback on the left and ``horizon`` days on the right."""
        padding = ((0, 0), (self.settings.lookback, horizon))
        return np.pad(
            to_matrix(series["history"]).astype(float), padding, constant_values=np.nan
        )

    def cells(
        self, sales: np.ndarray, rows: np.ndarray, days: np.ndarray
    ) -> np.ndarray:
        """Return the flat index into ``sales`` of each (row, day) pair."""
        return rows * sales.shape[1] + self.settings.lookback + days - 1

    def vectors(
        self,
        series: pa.RecordBatch,
        sales: np.ndarray,
        rows: np.ndarray,
        days: np.ndarray,
    ) -> np.ndarray:
        """Build the full feature matrix for the (row, day) pairs."""
        features = self.without_sales(series, rows, days)
        self.fill(features, self.of_sales(sales, rows, days))
        return features

    def without_sales(
        self, series: pa.RecordBatch, rows: np.ndarray, days: np.ndarray
    ) -> np.ndarray:
        """Like ``vectors``, but leave the ``of_sales`` features uninitialized."""
        features = np.empty((len(self.names), len(rows)))
        static_features = dict(
            zip(self.fixed, to_matrix(series["fixed"]).T.take(rows, axis=1))
        )
        self.fill(
            features,
            static_features | self.of_day(days) | self.of_prices(series, rows, days),
        )
        return features

    def fill(self, features: np.ndarray, updates: dict[str, np.ndarray]) -> None:
        """Write each named feature to the start of its row in ``features``, replacing NaN with 0."""
        for name, feature in updates.items():
            features[self.names.index(name), : len(feature)] = np.where(
                np.isnan(feature), 0, feature
            )

    def of_day(self, days: np.ndarray) -> dict[str, np.ndarray]:
        """Look up calendar and date features."""
        return {name: feature[days] for name, feature in self.by_day.items()}

    def of_prices(
        self, series: pa.RecordBatch, rows: np.ndarray, days: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute price features."""
        price = to_matrix(series["prices"])[rows, self.weeks[days]]
        features = {
            "sell_price": price,
            "price_norm": _safe_divide(
                price, series["mean_price"].to_numpy(False)[rows]
            ),
        }
        weekly_prices = to_matrix(
            series["filled_prices" if self.settings.fill_prices else "prices"]
        )
        current = weekly_prices[rows, self.weeks[days]]
        for lag in self.settings.price_lags:
            lagged = np.where(
                days > lag,
                weekly_prices[rows, self.weeks[np.maximum(days - lag, 1)]],
                np.nan,
            )
            features[f"price_change_{lag}"] = _safe_divide(current, lagged) - 1
        for name, column in self.settings.weekly.items():
            features[name] = to_matrix(series[column])[rows, self.weeks[days]]
        return features

    def of_sales(
        self, sales: np.ndarray, rows: np.ndarray, days: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute lag and rolling-window features."""
        flat_sales = sales.ravel()
        lookback = self.settings.lookback
        window_starts = self.cells(sales, rows, days) - lookback
        return self.looking_back(
            lambda lag: flat_sales[lookback - lag :].take(window_starts)
        )

    def labelled(
        self, series: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of the ``explode_days`` pairs with known sales, their ``ln(1 + sales)`` and their features."""
        sales, (rows, days) = self.sales(series), explode_days(series)
        targets = sales.ravel()[self.cells(sales, rows, days)]
        is_known = targets >= 0
        return (
            is_known,
            np.log1p(targets[is_known]),
            self.vectors(series, sales, rows[is_known], days[is_known]),
        )

    def grid(
        self, series: pa.RecordBatch, rescale: Callable | None = None
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the sales of the ``explode_days`` pairs as a matrix, and each feature as a matrix broadcastable to it.

        If all series cover the same consecutive days, the shape is (series, days), and features that depend only on
        the series or only on the day are not repeated. Otherwise there is one row per pair.

        Args:
            rescale: Applied element-wise to the features derived from a series' own sales and prices.
        """

        def postprocess(feature: np.ndarray) -> np.ndarray:
            return rescale(_fill_nan(feature)) if rescale else _fill_nan(feature)

        (rows, days), day_counts = explode_days(series), list_lengths(series["days"])
        n_days = day_counts.max(initial=0)
        if (
            n_days
            and (day_counts == n_days).all()
            and (days.reshape(-1, n_days) == days[0] + np.arange(n_days)).all()
        ):
            targets, derived = self.of_run(series, days[:n_days], postprocess)
            rows = np.arange(len(series))[:, None]
            days = days[None, :n_days]
        else:
            sales = self.sales(series)
            rows = rows[:, None]
            days = days[:, None]
            targets = sales.ravel()[self.cells(sales, rows, days)]
            derived = self.of_sales(sales, rows, days) | self.of_prices(
                series, rows, days
            )
            derived = {name: postprocess(feature) for name, feature in derived.items()}
        unscaled = dict(
            zip(self.fixed, to_matrix(series["fixed"]).T[:, rows])
        ) | self.of_day(days)
        return targets, [
            derived[name] if name in derived else _fill_nan(unscaled[name])
            for name in self.names
        ]

    def of_run(
        self,
        series: pa.RecordBatch,
        days: np.ndarray,
        postprocess: Callable = np.asarray,
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return the sales and the ``of_sales`` and ``of_prices`` features, by series and day, for consecutive ``days``.

        ``postprocess`` is applied to every feature. Values shared across lags or within a week are processed only once.
        """
        settings = self.settings
        lookback = self.settings.lookback
        n_days = len(days)
        recent_sales = self.sales(series)[:, days[0] - 1 : days[-1] + lookback]
        processed = postprocess(recent_sales)
        features = {
            f"lag_{lag}": processed[:, lookback - lag :][:, :n_days]
            for lag in settings.lags
        }
        rolling = self._rolling_from_totals(recent_sales) or self.looking_back(
            lambda lag: recent_sales[:, lookback - lag :][:, :n_days]
        )
        features |= {
            name: postprocess(feature)
            for name, feature in rolling.items()
            if name not in features
        }

        lagged_days = days - np.array([0, *settings.price_lags])[:, None]
        weeks = np.where(lagged_days > 0, self.weeks[np.maximum(lagged_days, 1)], -1)
        is_new_week = np.append(True, np.diff(weeks).any(axis=0))
        price_features = self.of_prices(
            series, np.arange(len(series))[:, None], days[None, is_new_week]
        )
        features |= {
            name: postprocess(feature).take(np.cumsum(is_new_week) - 1, axis=1)
            for name, feature in price_features.items()
        }
        return recent_sales[:, lookback:], features

    def _rolling_from_totals(self, recent_sales: np.ndarray) -> dict[str, np.ndarray]:
        """Compute rolling features for the days after the lookback from prefix sums. Empty if these may be inexact."""
        units, features = _fill_nan(recent_sales), {}
        if (
            np.abs(units).max(initial=0) * recent_sales.shape[1] > 2**25
            or (units != np.rint(units)).any()
        ):
            return features
        prefix_sums = np.zeros((3, len(recent_sales), recent_sales.shape[1] + 1))
        for total, terms in zip(
            prefix_sums, (units, units * units, np.isnan(recent_sales))
        ):
            np.cumsum(terms, axis=1, out=total[:, 1:])
        start = self.settings.lookback + 1 - self.settings.gap
        end = -self.settings.gap
        for window in self.settings.windows:
            total, sum_sq, n_missing = (
                prefix_sums[..., start:end]
                - prefix_sums[..., start - window : end - window]
            )
            count = np.where(n_missing > 0, np.nan, window)
            features[f"rmean_{window}"] = total / count
            features[f"rstd_{window}"] = np.sqrt(
                (window * sum_sq - total * total) / (count * (window - 1))
            )
        return features

    def looking_back(
        self, get_lagged_sales: Callable[[int], np.ndarray]
    ) -> dict[str, np.ndarray]:
        """Compute lag and rolling-window features from a function that returns the sales at a given lag in days."""
        features = {f"lag_{lag}": get_lagged_sales(lag) for lag in self.settings.lags}
        shift = np.ascontiguousarray(get_lagged_sales(self.settings.gap))
        total, sum_sq, delta = np.zeros((3, *shift.shape))
        for window in range(2, max(self.settings.windows, default=0) + 1):
            total += np.subtract(
                get_lagged_sales(self.settings.gap + window - 1), shift, out=delta
            )
            sum_sq += np.square(delta, out=delta)
            if window in self.settings.windows:
                features[f"rmean_{window}"] = (window * shift + total) / window
                features[f"rstd_{window}"] = np.sqrt(
                    (window * sum_sq - total * total) / (window * (window - 1))
                )
        return features


def explode_days(series: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and day number of every element of the list column ``days``."""
    return np.repeat(np.arange(len(series)), list_lengths(series["days"])), values(
        series["days"]
    ).astype(np.intp)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_pairs: int = 20_000
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``max_pairs`` series-days each, to bound the size of their feature matrices."""
    for series in batches:
        step = max(max_pairs // list_lengths(series["days"]).max(initial=1), 1)
        yield from (series.slice(start, step) for start in range(0, len(series), step))


def _fill_nan(array: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(array), 0.0, array)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator == 0, np.nan, denominator)
