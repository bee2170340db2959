"""Incremental sales reports sent by stores after the export. A report overwrites its series' sales for that day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.history import lagged_sales
from shelfcast.functions.timeline import Timeline
from shelfcast.operators.layout import disable_broadcast, repartition_by_keys
from shelfcast.sources.schemas import SEGMENT_KEY, SERIES_KEY

_SERIES_DAY_KEY = ["id", *SEGMENT_KEY, "date"]
_LATEST_REPORT_EXPR = "max((reported_at, report_id, sales))"


def validate_reports(
    feed: DataFrame, series: DataFrame, timeline: Timeline
) -> DataFrame:
    """Deduplicate reports, adding a ``copies`` count, the series' ``id`` and ``cat_id``, and a ``fault`` if invalid."""
    reports = feed.groupBy(feed.columns).agg(F.count("*").alias("copies"))
    in_calendar_range = (
        f"date BETWEEN DATE'{timeline.first_date}' AND DATE'{timeline.calendar_end}'"
    )
    fault_expr = f"""
        CASE WHEN id IS NULL THEN 'unknown_series'
             WHEN date IS NULL OR NOT ({in_calendar_range}) THEN 'bad_date'
             WHEN sales IS NULL OR sales < 0 THEN 'bad_sales' END AS fault"""
    return reports.join(
        series.select("id", "cat_id", *SERIES_KEY), SERIES_KEY, "left"
    ).selectExpr("*", fault_expr)


def get_latest_reports(valid_reports: DataFrame) -> DataFrame:
    """Return the latest report and the number of ``versions`` per series and date, breaking ties by highest id.

    Uses ``max`` rather than a ranking window, so a day with many reports is partially aggregated before the shuffle.
    """
    latest = valid_reports.groupBy(_SERIES_DAY_KEY).agg(
        F.expr(f"{_LATEST_REPORT_EXPR} AS winner"), F.count("*").alias("versions")
    )
    return latest.select(
        *_SERIES_DAY_KEY, "winner.sales", "winner.report_id", "versions"
    )


def get_changed_sales(valid_reports: DataFrame, is_old_expr: str) -> DataFrame:
    """Return ``sales`` and the value it ``replaced``, if any, for each series and date whose latest report is new.

    Args:
        is_old_expr: SQL predicate that matches the reports that are not new.
    """
    latest = valid_reports.groupBy(_SERIES_DAY_KEY).agg(
        F.expr(f"{_LATEST_REPORT_EXPR} AS winner"),
        F.expr(f"{_LATEST_REPORT_EXPR} FILTER (WHERE {is_old_expr}) AS former"),
    )
    changed = latest.filter("winner IS DISTINCT FROM former")
    return changed.selectExpr(
        *_SERIES_DAY_KEY, "winner.sales", "former.sales AS replaced"
    )


def upsert_reports(
    series: DataFrame,
    latest_reports: DataFrame,
    old_timeline: Timeline,
    new_timeline: Timeline,
) -> DataFrame:
    """Realign each ``history`` to ``new_timeline`` and upsert reported sales. New days without a report get 0."""
    reports_by_series = latest_reports.groupBy("id").agg(
        F.expr("map_from_entries(collect_list((date, sales))) AS reported")
    )
    # Most reports are for new days, so the history before a series' first report is copied as a single slice.
    first_changed_date = f"least(array_min(map_keys(reported)), DATE'{old_timeline.date(old_timeline.days + 1)}')"
    prefix_length_expr = (
        f"greatest({new_timeline.day_sql(first_changed_date)} - 1, 0) AS unchanged"
    )
    joined = repartition_by_keys(series, "id").join(
        disable_broadcast(reports_by_series), "id", "left"
    )
    prefix_expr = (
        f"slice(history, {old_timeline.day(new_timeline.first_date)}, unchanged)"
    )
    sales_expr = f"coalesce(reported[date], if(date > DATE'{old_timeline.last_date}', 0, {lagged_sales(old_timeline)}))"
    history = F.expr(
        f"concat({prefix_expr}, transform(slice(dates, unchanged + 1, size(dates)), date -> {sales_expr}))"
    )
    with_dates = joined.select(
        "*", new_timeline.dates().alias("dates"), F.expr(prefix_length_expr)
    )
    return with_dates.withColumn("history", history).select(series.columns)
