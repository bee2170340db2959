"""Demand analysis: event and benefit-day uplift, price effects and sales profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.history import total
from shelfcast.functions.literals import collection_literal
from shelfcast.functions.timeline import Timeline
from shelfcast.operators.panel import (
    build_priced_panel,
    aggregate_daily_sales,
    with_calendar,
)
from shelfcast.sources.schemas import (
    SEGMENT_KEY,
    SERIES_KEY,
    get_benefit_columns,
    quote_identifier,
)
from shelfcast.sources.scratch import checkpoint, materialize


def event_uplift(
    series: DataFrame, calendar: DataFrame, timeline: Timeline
) -> DataFrame:
    """Compare mean sales on each event's days with those on non-event days, per state and category."""
    group_cols = ["state_id", "cat_id"]
    events_expr = "array_distinct(array_compact(array(event_name_1, event_name_2)))"
    baseline_mean_expr = "max(if(event_name IS NULL, event_mean, NULL)) OVER (PARTITION BY state_id, cat_id)"
    return (
        with_calendar(
            aggregate_daily_sales(series, timeline, group_cols), calendar, timeline
        )
        .selectExpr("*", f"explode_outer({events_expr}) AS event_name")
        .groupBy("event_name", *group_cols)
        .agg(
            F.expr("count(*) AS event_days"),
            F.expr("try_divide(sum(units), sum(cells)) AS event_mean"),
        )
        .selectExpr("*", f"{baseline_mean_expr} AS plain_mean")
        .filter("event_name IS NOT NULL")
        .selectExpr("*", "try_divide(event_mean, plain_mean) AS uplift")
    )


def benefit_day_uplift(
    series: DataFrame, calendar: DataFrame, timeline: Timeline
) -> DataFrame:
    """Compare each segment's mean sales on its state's benefit days with those on other days, per weekday."""
    benefit_cols = get_benefit_columns(calendar.columns)
    benefit_flags = F.array(
        *(F.expr(f"{quote_identifier(name)} <=> 1") for name in benefit_cols)
    ).cast("array<boolean>")
    flags_by_column = F.map_from_arrays(
        collection_literal(benefit_cols, "array<string>"), benefit_flags
    )
    return (
        with_calendar(
            aggregate_daily_sales(series, timeline, ["state_id", *SEGMENT_KEY]),
            calendar,
            timeline,
        )
        .withColumn(
            "pays",
            F.try_element_at(
                flags_by_column, F.expr("concat('snap_', lower(state_id))")
            ),
        )
        .filter("pays IS NOT NULL")
        .groupBy(*SEGMENT_KEY, "weekday")
        .agg(
            F.expr("sum(if(pays, cells, 0)) AS benefit_cells"),
            F.expr("sum(if(pays, 0, cells)) AS other_cells"),
            F.expr(
                "try_divide(sum(if(pays, units, 0)), sum(if(pays, cells, 0))) AS benefit_mean"
            ),
            F.expr(
                "try_divide(sum(if(pays, 0, units)), sum(if(pays, 0, cells))) AS other_mean"
            ),
        )
        .selectExpr("*", "try_divide(benefit_mean, other_mean) AS uplift")
    )


def price_elasticity(series: DataFrame, timeline: Timeline) -> DataFrame:
    """Estimate each item's slope of ``ln(1 + sales)`` on ``ln(price)``, centring each series on its own means."""
    panel = build_priced_panel(series, timeline).selectExpr(
        "*", "if(sales >= 0 AND sell_price > 0, sell_price, NULL) AS price"
    )
    series_stats = panel.groupBy(SERIES_KEY).agg(
        F.expr("count(price) AS observations"),
        F.expr("min(price) < max(price) AS varies"),
        F.expr("covar_pop(log1p(sales), ln(price)) * count(price) AS xy"),
        F.expr("var_pop(ln(price)) * count(price) AS xx"),
    )
    return series_stats.groupBy("item_id").agg(
        F.expr("sum(observations) AS observations"),
        F.expr("count_if(varies) AS varying_series"),
        F.expr(
            "try_divide(sum(xy) FILTER (WHERE varies), sum(xx) FILTER (WHERE varies)) AS elasticity"
        ),
    )


def relative_prices(series: DataFrame, timeline: Timeline) -> DataFrame:
    """Divide each non-null weekly price by its department and category mean prices for the same store and week."""
    group_cols = [*SEGMENT_KEY, "dept_id", "wm_yr_wk"]
    weekly_prices = F.inline(
        F.arrays_zip(collection_literal(timeline.weeks, "array<bigint>"), "prices")
    ).alias("wm_yr_wk", "sell_price")
    packed = checkpoint(series.select("id", *SEGMENT_KEY, "dept_id", "prices"))
    prices = packed.select("*", weekly_prices).filter("sell_price IS NOT NULL")
    dept_totals = prices.groupBy(group_cols).agg(
        F.expr("sum(sell_price) AS total"), F.expr("count(*) AS listed")
    )
    category_window = "OVER (PARTITION BY store_id, cat_id, wm_yr_wk)"
    means = dept_totals.selectExpr(
        *group_cols,
        "total / listed AS dept_mean",
        f"sum(total) {category_window} / sum(listed) {category_window} AS cat_mean",
    )
    return prices.join(materialize(means), group_cols, "left").selectExpr(
        "id",
        "wm_yr_wk",
        "sell_price",
        "try_divide(sell_price, dept_mean) AS dept_relative",
        "try_divide(sell_price, cat_mean) AS cat_relative",
    )


def sales_profile(
    series: DataFrame, cap: float, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Count daily sales that are 0 or above ``cap``, and compute positive-sales percentiles, per store and department.

    Sales are low-cardinality integers, so counting each value gives exact percentiles at a lower cost than
    a quantile sketch.
    """
    group_cols = ["store_id", "dept_id"]
    value_counts = (
        series.select(*group_cols, F.explode("history").alias("sales"))
        .groupBy(*group_cols, "sales")
        .count()
    )
    cumulative_counts = value_counts.selectExpr(
        "*",
        "sum(if(sales > 0, count, 0)) OVER (PARTITION BY store_id, dept_id ORDER BY sales) AS up_to",
        "sum(if(sales > 0, count, 0)) OVER (PARTITION BY store_id, dept_id) AS selling",
    )
    return cumulative_counts.groupBy(group_cols).agg(
        F.expr("sum(nvl2(sales, count, 0)) AS known_cells"),
        F.expr("sum(if(sales = 0, count, 0)) AS zero_cells"),
        F.expr(f"sum(if(sales > {cap}, count, 0)) AS over_cap_cells"),
        F.expr("max(sales) AS max_sales"),
        *(
            F.expr(
                f"min(sales) FILTER (WHERE sales > 0 AND 100 * up_to >= {p} * selling) AS p{p}"
            )
            for p in percentiles
        ),
    )


def weekly_assortment(
    series: DataFrame, timeline: Timeline, precision: int = 14
) -> DataFrame:
    """Aggregate weekly units and approximate distinct ``selling_items`` at store, state and chain level.

    A HyperLogLog sketch with ``2 ** precision`` buckets is built per store and merged for the higher levels. At
    precision 14 the standard error is 0.8%.
    """
    week_keys = timeline.week_keys[: timeline.days]
    week_spans = [
        {
            "wm_yr_wk": week,
            "first": week_keys.index(week) + 1,
            "days": week_keys.count(week),
        }
        for week in sorted(set(week_keys))
    ]
    sketch_expr = f"hll_sketch_agg(if(units > 0, xxhash64(item_id), NULL), {precision})"
    return (
        series.select(
            "*",
            F.inline(
                collection_literal(
                    week_spans, "array<struct<wm_yr_wk: bigint, first: int, days: int>>"
                )
            ),
        )
        .selectExpr("*", f"{total('slice(history, first, days)')} AS units")
        .groupBy("wm_yr_wk", "state_id", "store_id")
        .agg(F.expr("sum(units) AS units"), F.expr(f"{sketch_expr} AS items"))
        .selectExpr(
            "*",
            "stack(3, 'store', store_id, 'state', state_id, 'total', '*') AS (level, place)",
        )
        .groupBy("level", "place", "wm_yr_wk")
        .agg(
            F.expr("sum(units) AS units"),
            F.expr("hll_sketch_estimate(hll_union_agg(items)) AS selling_items"),
        )
    )


def quantile_cuts(
    df: DataFrame, columns: Sequence[str], bins: int, rank_error: float
) -> DataFrame:
    """Return ``cut`` points ``k`` = 1, 2, ... that split each column's non-null values into ``bins`` quantile bins."""
    probabilities = f"array({', '.join(f'{k / bins}D' for k in range(1, bins))})"
    # One sketch per column avoids unpivoting to a row per value and looking up each value's group.
    column_stats = (
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("value_count"),
            F.percentile_approx(
                name, F.expr(probabilities), round(1 / rank_error)
            ).alias("cuts"),
        )
        for name in columns
    )
    return (
        df.agg(F.array(*column_stats).alias("described"))
        .select(F.inline("described"))
        .selectExpr("*", "posexplode(cuts) AS (position, cut)")
        .selectExpr("feature", "position + 1 AS k", "value_count", "cut")
    )
