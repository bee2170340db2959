"""Demand analysis jobs that inform the forecast's features and settings."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import demand
from shelfcast.plans.common import load_priced_series, load_series
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.inputs import Inputs


def event_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each calendar event's uplift in mean sales per state and category, relative to non-event days."""
    inputs = Inputs(spark, data_dir)
    return demand.event_uplift(load_series(inputs), inputs.calendar, inputs.timeline)


def benefit_day_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's uplift in mean sales on its state's benefit (SNAP) days, by weekday."""
    inputs = Inputs(spark, data_dir)
    return demand.benefit_day_uplift(
        load_series(inputs), inputs.calendar, inputs.timeline
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's price elasticity of demand, controlling for store fixed effects."""
    inputs = Inputs(spark, data_dir)
    return demand.price_elasticity(load_priced_series(inputs), inputs.timeline)


def approx_sales_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile daily sales per store and department to measure intermittency and validate the forecast cap."""
    return demand.sales_profile(
        load_series(Inputs(spark, data_dir)), settings.forecast.cap
    )


def approx_selling_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct items sold each week at store, state and chain level."""
    inputs = Inputs(spark, data_dir)
    return demand.weekly_assortment(load_series(inputs), inputs.timeline)
