"""Jobs that build the daily panel and its training and validation splits."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from shelfcast.concurrency import run_concurrently
from shelfcast.operators.models import FIRST_MEMBER
from shelfcast.operators.panel import (
    missing_prices,
    build_panel_from_order_lines,
    build_priced_panel,
    compute_segment_date_ranges,
    aggregate_daily_sales,
    with_calendar,
)
from shelfcast.operators.series import pack_sales, unpack, with_prices
from shelfcast.operators.splits import (
    compute_segment_status,
    get_split_ranges,
    summarize_splits,
)
from shelfcast.plans.common import load_priced_series, load_series, resolve_output_dir
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import SEGMENT_KEY, SERIES_LABELS, quote_identifier
from shelfcast.sources.scratch import checkpoint
from shelfcast.sources.tables import Table

log = logging.getLogger(__name__)


def build_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per series and day with calendar columns and the weekly price. Log the missing price count."""
    inputs = Inputs(spark, data_dir)
    series = checkpoint(load_priced_series(inputs))
    log.info("Panel: %s", missing_prices(series, inputs.timeline).first().asDict())
    panel = with_calendar(
        build_priced_panel(series, inputs.timeline), inputs.calendar, inputs.timeline
    )
    calendar_cols = [
        quote_identifier(name) for name in inputs.calendar.columns if name != "d"
    ]
    return panel.select(
        "id", *SERIES_LABELS, "d", "sales", *calendar_cols, "sell_price"
    )


def missing_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total panel rows and rows with a missing price. A price of 0 does not count as missing."""
    inputs = Inputs(spark, data_dir)
    return missing_prices(load_priced_series(inputs), inputs.timeline)


def panel_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series count and date range of non-null sales per store and category, to detect stale segments."""
    inputs = Inputs(spark, data_dir)
    return compute_segment_date_ranges(load_series(inputs), inputs.timeline)


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily units sold per store and category, with the count of series that have non-null sales."""
    inputs = Inputs(spark, data_dir)
    return aggregate_daily_sales(load_series(inputs), inputs.timeline, SEGMENT_KEY)


def temporal_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write daily sales as one training and two validation tables under ``splits``.

    Each split reads only its own day columns, which avoids partitioning rows by split.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    timeline = inputs.timeline

    def write_split(name: str, days: range) -> DataFrame:
        series = load_series(inputs, days.start, days.stop - 1)
        split_df = unpack(series, timeline.with_history(days.stop - 1).tail(len(days)))
        table = Table(spark, f"{output_dir}/splits/{name}")
        return table.replace(
            split_df.selectExpr("id", "date", "sales", f"'{name}' AS split")
        ).read()

    splits = get_split_ranges(timeline.days, settings.split)
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(write_split, name, days) for name, days in splits.items())
        ),
    )


def split_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each split's date range, row count and null rate of lag features."""
    inputs = Inputs(spark, data_dir)
    return summarize_splits(
        load_series(inputs), inputs.timeline, settings.split, settings.features.lags
    )


def segment_eligibility(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each store and category has enough rows to train segment models, with the reason if not."""
    inputs = Inputs(spark, data_dir)
    return compute_segment_status(inputs.sales_wide, inputs.days, settings.split)


def recent_segment_history(
    spark: SparkSession, data_dir: str, days: int = 60
) -> DataFrame:
    """Return the last ``days`` of sales and prices for segments with their own model. Reads only those day columns."""
    inputs = Inputs(spark, data_dir)
    recent_timeline = inputs.timeline.tail(days)
    segment_models = inputs.read("saved_models").filter(f"member = {FIRST_MEMBER}")
    series = pack_sales(
        inputs.sales_wide, inputs.timeline.day(recent_timeline.first_date)
    ).join(segment_models, SEGMENT_KEY, "left_semi")
    panel = build_priced_panel(
        with_prices(series, inputs.read("sell_prices"), recent_timeline),
        recent_timeline,
    )
    return panel.select("id", "date", *SEGMENT_KEY, "item_id", "sales", "sell_price")


def panel_from_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines into the gap-free daily panel that lag features require, with one series per supplier."""
    order_lines = Inputs(spark, data_dir).read("lineitem")
    return build_panel_from_order_lines(
        order_lines.selectExpr(
            "l_suppkey AS id", "date(l_shipdate) AS date", "l_quantity AS quantity"
        )
    )
