"""SQL expressions on a series' ``history``: an array of daily sales in date order, with nulls for missing days.

Lag and rolling features are array lookups, so they can be computed for any day without a sort or
shuffle, and without computing the features of earlier days.
"""

from collections.abc import Sequence

from shelfcast.functions.timeline import Timeline


def lagged_sales(timeline: Timeline, lag: int = 0) -> str:
    """Return SQL for the sales ``lag`` days before the row's ``date``, or null outside the history."""
    return f"get(history, {timeline.position_sql(lag)})"


def lag_features(timeline: Timeline, lags: Sequence[int]) -> dict[str, str]:
    """Return SQL for a ``lag_k`` feature for each ``k`` in ``lags``."""
    return {f"lag_{lag}": f"double({lagged_sales(timeline, lag)})" for lag in lags}


def rolling_features(
    timeline: Timeline, windows: Sequence[int], gap: int
) -> dict[str, str]:
    """Return SQL for the rolling mean and sample standard deviation of each window, ending ``gap`` days back.

    Both are null if any day in the window is missing. Values are centered on the window's last value before summing,
    so a constant window has a standard deviation of exactly 0.
    """
    anchor = f"double({lagged_sales(timeline, gap)})"
    features = {}
    for days in windows:
        deltas = [
            f"(double({lagged_sales(timeline, gap + offset)}) - {anchor})"
            for offset in range(1, days)
        ]
        delta_sum = _balanced_sum(deltas)
        sq_sum = _balanced_sum([f"({delta} * {delta})" for delta in deltas])
        features[f"rmean_{days}"] = f"({days} * {anchor} + {delta_sum}) / {days}"
        features[f"rstd_{days}"] = (
            f"sqrt(({days} * {sq_sum} - {delta_sum} * {delta_sum}) / {days * (days - 1)})"
        )
    return features


def _balanced_sum(terms: Sequence[str]) -> str:
    """Sum terms as a shallow expression tree, split at powers of two so windows share common subexpressions."""
    if len(terms) == 1:
        return terms[0]
    split = 1 << ((len(terms) - 1).bit_length() - 1)
    return f"({_balanced_sum(terms[:split])} + {_balanced_sum(terms[split:])})"


def between(values: str, first_day: int | str, last_day: int | str) -> str:
    """Return SQL that slices a daily array between two day numbers, inclusive, clipped to the array bounds."""
    start = f"greatest({first_day}, 1)"
    return f"slice({values}, {start}, greatest({last_day} - {start} + 1, 0))"


def trailing_window(values: str, last_day: int | str, days: int) -> str:
    """Return SQL for the ``days`` elements of a daily array ending at ``last_day``, clipped to the array bounds."""
    return between(values, f"{last_day} - {days - 1}", last_day)


def total(values: str, zero: str = "0L") -> str:
    """Return SQL that sums an array, ignoring nulls. ``zero`` determines the result type."""
    return f"aggregate({values}, {zero}, (so_far, value) -> so_far + coalesce(value, {zero}))"


def non_null_count(values: str) -> str:
    """Return SQL that counts the non-null elements of an array."""
    return f"bigint(size(array_compact({values})))"


def daily_differences(column: str) -> str:
    """Return SQL for the first differences of an array column. A difference is null if either element is null."""
    length = f"greatest(size({column}) - 1, 0)"
    return f"zip_with(slice({column}, 2, {length}), slice({column}, 1, {length}), (b, a) -> double(b) - a)"


def mean_square(column: str) -> str:
    """Return SQL for the mean square of an array column, or null if the array is empty."""
    return f"try_divide(aggregate({column}, 0D, (so_far, value) -> so_far + value * value), size({column}))"
