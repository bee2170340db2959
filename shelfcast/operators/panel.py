"""The daily panel: one row per series and day, without gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.prices import lagged_price, priced_day_count
from shelfcast.functions.timeline import Timeline
from shelfcast.operators.layout import repartition_by_keys
from shelfcast.operators.series import sum_by_position, unpack
from shelfcast.sources.schemas import SEGMENT_KEY


def build_priced_panel(
    series_df: DataFrame, timeline: Timeline, dates: Column | None = None
) -> DataFrame:
    """Explode series with prices into daily rows, each with the ``sell_price`` of its own week."""
    return unpack(series_df, timeline, dates).withColumn(
        "sell_price", lagged_price(timeline)
    )


def with_calendar(
    df: DataFrame, calendar_df: DataFrame, timeline: Timeline
) -> DataFrame:
    """Broadcast join the calendar, whose size ``timeline`` has validated. Its ``d`` replaces the day number."""
    in_range_df = calendar_df.filter(
        f"date BETWEEN DATE'{timeline.first_date}' AND DATE'{timeline.calendar_end}'"
    )
    return df.drop("d").join(F.broadcast(in_range_df), "date", "left")


def missing_prices(series_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Return a one-row summary of total panel rows and missing prices, without exploding the series."""
    unpriced_days = f"{timeline.days} - {priced_day_count(timeline, timeline.days)}"
    counts_df = series_df.selectExpr(
        f"count(*) * {timeline.days} AS panel_rows",
        f"coalesce(sum({unpriced_days}), 0) AS missing_prices",
    )
    return counts_df.selectExpr(
        "*", "try_divide(100D * missing_prices, panel_rows) AS missing_percent"
    )


def aggregate_daily_sales(
    series_df: DataFrame, timeline: Timeline, keys: Sequence[str]
) -> DataFrame:
    """Return the ``units`` sold and the count of non-null sales values (``cells``) per group and ``date``."""
    flagged_df = series_df.selectExpr(
        *keys, "history", "transform(history, sales -> nvl2(sales, 1, 0)) AS known"
    )
    return sum_by_position(flagged_df, keys, ["history", "known"]).selectExpr(
        *keys,
        f"{timeline.date_sql('position + 1')} AS date",
        "bigint(history) AS units",
        "bigint(known) AS cells",
    )


def compute_segment_date_ranges(series_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Return each segment's ``series_count`` and its first and last dates with known sales (null if there are none)."""
    known_days = "transform(history, (sales, position) -> nvl2(sales, position + 1, NULL)) AS known"
    by_segment = series_df.selectExpr(*SEGMENT_KEY, known_days).groupBy(SEGMENT_KEY)
    return by_segment.agg(
        F.expr("count(*) AS series_count"),
        F.expr(f"{timeline.date_sql('min(array_min(known))')} AS first_date"),
        F.expr(f"{timeline.date_sql('max(array_max(known))')} AS last_date"),
    )


def build_panel_from_order_lines(lines_df: DataFrame) -> DataFrame:
    """Aggregate order lines (``id``, ``date``, ``quantity``) into a panel where all series span the same date range.

    Only days with orders are shuffled. Gaps are then zero-filled by exploding each row up to the next order date
    in its series.
    """
    lines_df = lines_df.filter("id IS NOT NULL AND date IS NOT NULL")
    min_date, max_date = (
        F.lit(date).cast("date")
        for date in lines_df.selectExpr("min(date)", "max(date)").first()
    )
    is_finite = "abs(quantity) < double('infinity')"
    daily_sales_df = lines_df.groupBy("id", F.col("date").alias("sold_on")).agg(
        F.expr(f"coalesce(sum(quantity) FILTER (WHERE {is_finite}), 0D) AS sales"),
        F.count("*").alias("line_count"),
    )
    window = "OVER (PARTITION BY id ORDER BY sold_on)"
    span_start = F.when(F.expr(f"lag(sold_on) {window} IS NULL"), min_date).otherwise(
        F.col("sold_on")
    )
    span_end = F.coalesce(F.expr(f"date_sub(lead(sold_on) {window}, 1)"), max_date)
    spans_df = repartition_by_keys(daily_sales_df, "id").select(
        "*", span_start.alias("since"), span_end.alias("until")
    )
    exploded_df = spans_df.withColumn("date", F.expr("explode(sequence(since, until))"))
    return exploded_df.withColumn("d", F.datediff("date", min_date) + 1).selectExpr(
        "id",
        "date",
        "d",
        "if(date = sold_on, sales, 0D) AS sales",
        "if(date = sold_on, line_count, 0L) AS line_count",
    )
