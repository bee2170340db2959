"""Operators for packed series: one row per series, with daily and weekly values stored in arrays.

All shuffles run on the packed rows before they are exploded into one row per day, so computing features never
shuffles or sorts the daily panel, which has hundreds of times more rows. Array sizes are bounded by the calendar
and each series is a unique key, so no store, item or category can cause partition skew.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.history import lagged_sales
from shelfcast.functions.literals import collection_literal
from shelfcast.functions.prices import empty_prices
from shelfcast.functions.timeline import Timeline
from shelfcast.operators.layout import (
    disable_broadcast,
    add_codegen_barrier,
    repartition_by_keys,
)
from shelfcast.sources.schemas import SERIES_KEY, SERIES_LABELS, get_day_columns

# Number of array elements aggregated under one grouping key.
_CHUNK_SIZE = 16
# A pivot evaluates every output column for each row, so longer calendars are pivoted in chunks of this many weeks.
_WEEKS_PER_PIVOT = 12


def pack_sales(
    sales_wide: DataFrame, first_day: int = 1, last_day: int | None = None
) -> DataFrame:
    """Select ``id`` and the labels, and pack the columns from ``first_day`` to ``last_day`` into ``history``."""
    day_cols = get_day_columns(sales_wide.columns)[first_day - 1 : last_day]
    return sales_wide.selectExpr(
        "id",
        *SERIES_LABELS,
        f"cast(array({', '.join(day_cols)}) AS array<int>) AS history",
    )


def filter_prices_by_weeks(sell_prices: DataFrame, weeks: Sequence[int]) -> DataFrame:
    """Filter prices to the range spanned by ``weeks``, using a predicate that is pushed down to the scan."""
    return sell_prices.filter(
        F.col("wm_yr_wk").between(min(weeks, default=1), max(weeks, default=0))
    )


def pack_prices(sell_prices: DataFrame, weeks: list[int]) -> DataFrame:
    """Pivot ``weeks`` into a ``prices`` array per store and item. Duplicate rows are aggregated before the shuffle."""
    pivot_width = min(len(weeks), _WEEKS_PER_PIVOT)
    position = (
        F.array_position(collection_literal(weeks, "array<bigint>"), F.col("wm_yr_wk"))
        - 1
    )
    indexed_prices = (
        filter_prices_by_weeks(sell_prices, weeks)
        .withColumn("position", position)
        .withColumn("slot", F.col("position") % pivot_width)
    )
    pivot_expr = F.expr(
        f"array({', '.join(f'max(sell_price) FILTER (WHERE slot = {slot})' for slot in range(pivot_width))}) AS prices"
    )
    if pivot_width == len(weeks):
        return indexed_prices.groupBy(SERIES_KEY).agg(pivot_expr)
    chunk_exprs = (
        f"coalesce(by_run[{chunk}], array_repeat(double(NULL), {pivot_width}))"
        for chunk in range(math.ceil(len(weeks) / pivot_width))
    )
    return (
        indexed_prices.groupBy(
            *SERIES_KEY, F.expr(f"position DIV {pivot_width} AS run")
        )
        .agg(pivot_expr)
        .groupBy(SERIES_KEY)
        .agg(F.expr("map_from_entries(collect_list((run, prices))) AS by_run"))
        .selectExpr(
            *SERIES_KEY,
            f"slice(concat({', '.join(chunk_exprs)}), 1, {len(weeks)}) AS prices",
        )
    )


def with_prices(
    series: DataFrame, sell_prices: DataFrame, timeline: Timeline
) -> DataFrame:
    """Add a ``prices`` array with one element per calendar week."""
    packed_prices = pack_prices(sell_prices, timeline.weeks)
    joined = repartition_by_keys(series, *SERIES_KEY).join(
        disable_broadcast(packed_prices), SERIES_KEY, "left"
    )
    return joined.selectExpr(
        *series.columns, f"coalesce(prices, {empty_prices(timeline)}) AS prices"
    )


def with_forward_filled_prices(series: DataFrame) -> DataFrame:
    """Add ``filled_prices``, which forward-fills null weeks with the last known price."""
    run_starts_expr = "filter(sequence(0, size(prices) - 1), week -> week = 0 OR prices[week] IS NOT NULL) AS starts"
    run_length_expr = "coalesce(get(starts, run + 1), size(prices)) - week"
    runs_expr = f"transform(starts, (week, run) -> array_repeat(prices[week], {run_length_expr}))"
    return series.selectExpr("*", run_starts_expr).selectExpr(
        *series.columns, f"flatten({runs_expr}) AS filled_prices"
    )


def unpack(
    series: DataFrame, timeline: Timeline, dates: Column | None = None
) -> DataFrame:
    """Explode packed series into one row per series and ``date``, with day number ``d`` and ``sales``.

    Args:
        dates: Array of dates to include, which may differ by series. Defaults to the full history.
    """
    exploded = series.withColumn(
        "date", F.explode(timeline.dates() if dates is None else dates)
    )
    return exploded.selectExpr(
        "*", f"{timeline.day_sql()} AS d", f"{lagged_sales(timeline)} AS sales"
    )


def sum_sales_by_chunk(
    series: DataFrame, passthrough_cols: Sequence[str], array_expr: str
) -> DataFrame:
    """Return the sum (``units``) and non-null count (``cells``) of each chunk of the integer array ``array_expr``.

    Each series yields at least one row. These sums use codegen, whereas Spark interprets higher-order array functions
    element by element.
    """
    chunk_starts_expr = (
        f"explode(sequence(0, greatest(size(entries) - 1, 0), {_CHUNK_SIZE})) AS start"
    )
    chunks = series.selectExpr(
        *passthrough_cols, f"{array_expr} AS entries"
    ).selectExpr("*", chunk_starts_expr)
    element_exprs = [f"get(entries, start | {offset})" for offset in range(_CHUNK_SIZE)]
    sum_expr = " + ".join(
        f"coalesce(bigint({element}), 0L)" for element in element_exprs
    )
    count_expr = " + ".join(f"int({element} IS NOT NULL)" for element in element_exprs)
    return add_codegen_barrier(
        chunks.selectExpr(
            *passthrough_cols, f"{sum_expr} AS units", f"{count_expr} AS cells"
        )
    )


def sum_by_position(
    df: DataFrame, keys: Sequence[str], array_cols: Sequence[str]
) -> DataFrame:
    """Sum equal-length arrays element-wise into one row per group and 0-based ``position``. Nulls count as 0."""
    chunks = _sum_chunks(df, keys, array_cols)
    exploded = chunks.selectExpr(
        *keys,
        "start",
        f"posexplode(arrays_zip({', '.join(array_cols)})) AS (offset, sums)",
    )
    return exploded.selectExpr(*keys, "start + offset AS position", "sums.*")


def sum_arrays(
    df: DataFrame,
    keys: Sequence[str],
    array_cols: Sequence[str],
    each: Callable[[str], str] = str,
) -> DataFrame:
    """Sum equal-length arrays element-wise into one row per group, with arrays of doubles. Nulls count as 0.

    Args:
        each: Maps an element's SQL expression to the expression to sum. Unlike a higher-order array function, this
            uses codegen.
    """
    sorted_chunks_expr = (
        f"sort_array(collect_list(struct(start, {', '.join(array_cols)}))) AS chunks"
    )
    aggregated = (
        repartition_by_keys(_sum_chunks(df, keys, array_cols, each), *keys)
        .groupBy(*keys)
        .agg(F.expr(sorted_chunks_expr))
    )
    return aggregated.selectExpr(
        *keys, *(f"flatten(chunks.{name}) AS {name}" for name in array_cols)
    )


def _sum_chunks(
    df: DataFrame,
    keys: Sequence[str],
    array_cols: Sequence[str],
    each: Callable[[str], str] = str,
) -> DataFrame:
    """Sum arrays element-wise per group and chunk.

    Built-in sums partially aggregate hot keys before the shuffle, and chunking avoids repeating the keys for each day.
    """
    length_expr = f"size({array_cols[0]})"
    non_empty_df = df.selectExpr(*keys, *array_cols, f"{length_expr} AS length").filter(
        "length > 0"
    )
    chunks = non_empty_df.selectExpr(
        "*", f"explode(sequence(0, length - 1, {_CHUNK_SIZE})) AS start"
    )
    agg_exprs = []
    for name in array_cols:
        # ``start`` is a multiple of the chunk size, so ``|`` adds the offset.
        element_exprs = (
            each(f"get({name}, start | {offset})") for offset in range(_CHUNK_SIZE)
        )
        element_sums = ", ".join(
            f"sum(coalesce(double({element}), 0D))" for element in element_exprs
        )
        agg_exprs.append(
            F.expr(f"slice(array({element_sums}), 1, max(length) - start) AS {name}")
        )
    return chunks.groupBy(*keys, "start").agg(*agg_exprs)
