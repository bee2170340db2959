"""Jobs that forecast every series with the released models and report on the results."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import long_date_label
from shelfcast.functions.history import trailing_window, total
from shelfcast.functions.scores import whole_units
from shelfcast.operators.explanation import explain_forecasts
from shelfcast.operators.forecast import (
    explode_forecasts,
    forecast_series,
    get_backtest_origins,
)
from shelfcast.operators.intervals import (
    compute_error_quantiles,
    with_prediction_intervals,
)
from shelfcast.operators.panel import build_priced_panel
from shelfcast.operators.reports import with_forecast_summary
from shelfcast.plans.common import (
    load_global_model_and_features,
    load_models_and_features,
    resolve_output_dir,
)
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import SEGMENT_KEY
from shelfcast.sources.tables import Table


def build_daily_forecast(
    inputs: Inputs, settings: Settings, *passthrough_columns: str
) -> DataFrame:
    """Return the batch forecast as one row per series and step, including the series' ``passthrough_columns``."""
    models, features = load_models_and_features(inputs, settings)
    return explode_forecasts(
        forecast_series(features, models, settings.forecast, *passthrough_columns),
        features,
    )


def batch_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast every series with its segment's first model, falling back to the global model, and write one table."""
    forecast_df = build_daily_forecast(Inputs(spark, data_dir), settings, "id").select(
        "id", "date", "step", "model_id", "forecast", "units"
    )
    return (
        Table(spark, f"{resolve_output_dir(spark, out_dir)}/forecast")
        .replace(forecast_df)
        .read()
    )


def forecast_preview(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    count: int = 5,
) -> DataFrame:
    """Return the first ``count`` rows of the stored batch forecast, ordered by segment, date and series.

    If ``out_dir`` has no forecast yet, one is computed and written there first.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    forecast_table = Table(spark, f"{output_dir}/forecast")
    forecast_df = (
        forecast_table.read()
        if forecast_table.version()
        else batch_forecast(spark, data_dir, output_dir, settings)
    )
    joined_df = forecast_df.join(
        Inputs(spark, data_dir).sales_wide.select("id", *SEGMENT_KEY), "id"
    )
    return (
        joined_df.select(*SEGMENT_KEY, "date", "id", "forecast", "units")
        .sort(*SEGMENT_KEY, "date", "id")
        .limit(count)
    )


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    coverage: float = 0.8,
    origins: int = 3,
) -> DataFrame:
    """Return the batch forecast with prediction intervals at the target ``coverage``, for inventory planning.

    Every series is backtested from ``origins`` past forecast origins. The errors, pooled across stores by department
    and step, determine the interval width. Bounds are non-negative and are neither capped nor rounded.
    """
    models, features = load_models_and_features(Inputs(spark, data_dir), settings)
    timeline = features.timeline
    horizon = settings.forecast.horizon
    group_keys = ["dept_id", "step"]
    origin_dates = timeline.dates_of(get_backtest_origins(timeline, horizon, origins))
    actual_expr = f"slice(history, d + 1, {horizon})"
    backtest_df = forecast_series(
        features,
        models,
        settings.forecast,
        "dept_id",
        f"{actual_expr} AS actual",
        origins=origin_dates,
    )
    error_quantiles = compute_error_quantiles(
        explode_forecasts(backtest_df, features).selectExpr(
            "*", "actual[step - 1] AS sales"
        ),
        group_keys,
        coverage,
    )
    forecast_df = explode_forecasts(
        forecast_series(features, models, settings.forecast, "id", "dept_id"), features
    )
    return with_prediction_intervals(forecast_df, error_quantiles, group_keys).select(
        "id",
        "date",
        "step",
        "forecast",
        "error_count",
        "low_error",
        "high_error",
        "lower_bound",
        "upper_bound",
    )


def explain_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the batch forecast with per-feature contributions that explain each prediction.

    ``baseline`` is the model's mean margin over its series' history, and ``contributions`` are exact Shapley values in
    the model's feature order. If ``r`` is the baseline plus all contributions, the forecast is ``exp(exp(r)) - 1``,
    clipped at the cap.
    """
    models, features = load_models_and_features(Inputs(spark, data_dir), settings)
    return explain_forecasts(features, models, settings.forecast)


def long_horizon_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast every series with the global model over the maximum horizon, which may extend past the calendar."""
    models, features = load_global_model_and_features(Inputs(spark, data_dir), settings)
    max_horizon_settings = replace(
        settings.forecast, horizon=settings.forecast.max_horizon
    )
    global_model_features = features.with_columns(
        f"{models.global_model.model_id}L AS model_id"
    )
    return explode_forecasts(
        forecast_series(global_model_features, models, max_horizon_settings, "id"),
        features,
    ).select("id", "date", "step", "forecast")


def forecast_with_known_future(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast using known future events, benefit days and planned prices, which the batch forecast holds constant."""
    models, features = load_models_and_features(Inputs(spark, data_dir), settings)
    forecasts = forecast_series(
        features, models, settings.forecast, "id", follow_plans=True
    )
    return explode_forecasts(forecasts, features).select(
        "id", "date", "step", "forecast", "units"
    )


def forecast_step_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Monitor forecast drift and divergence: range, mean and capped series count per step, and overall as step 0."""
    return (
        build_daily_forecast(Inputs(spark, data_dir), settings)
        .rollup("step")
        .agg(
            F.count("*").alias("row_count"),
            F.min("forecast").alias("min_forecast"),
            F.max("forecast").alias("max_forecast"),
            F.avg("forecast").alias("mean_forecast"),
            F.expr(f"count_if(forecast >= {settings.forecast.cap}) AS capped"),
            F.expr("count_if(units = 0) AS zero_units"),
        )
        .fillna(0, "step")
    )


def history_with_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write historical sales and forecast units to one table with no date gaps. Reruns overwrite the table."""
    models, features = load_models_and_features(Inputs(spark, data_dir), settings)
    label_columns = ["store_id", "item_id"]
    actuals_df = build_priced_panel(features.series, features.timeline).selectExpr(
        "id",
        "date",
        *label_columns,
        "'actual' AS kind",
        "int(NULL) AS step",
        "sales",
        "sell_price",
    )
    forecast_df = explode_forecasts(
        forecast_series(features, models, settings.forecast, "id", *label_columns),
        features,
    ).selectExpr(
        "id", "date", *label_columns, "'forecast' AS kind", "step", "units AS sales"
    )
    table = Table(spark, f"{resolve_output_dir(spark, out_dir)}/history_with_forecast")
    return table.replace(
        actuals_df.unionByName(forecast_df, allowMissingColumns=True)
    ).read()


def segment_forecast_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the forecast total, daily average and peak day per store and category from each series' rounded units."""
    daily_totals = (
        build_daily_forecast(Inputs(spark, data_dir), settings, *SEGMENT_KEY)
        .groupBy(*SEGMENT_KEY, "date")
        .agg(F.count("*").alias("series_count"), F.sum("units").alias("units"))
    )
    segment_forecasts = daily_totals.groupBy(SEGMENT_KEY).agg(
        F.max("series_count").alias("series_count"),
        F.min("date").alias("start_date"),
        F.expr("sort_array(collect_list((date, units))).units AS forecast"),
    )
    return with_forecast_summary(segment_forecasts).selectExpr(
        *SEGMENT_KEY,
        "series_count",
        "total",
        "daily_avg",
        "peak",
        "peak_day AS peak_date",
        f"{long_date_label('peak_day')} AS peak_label",
    )


def top_forecast_items(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, count: int = 5
) -> DataFrame:
    """Return the top ``count`` items by forecast units in each store and category, with their recent sales."""
    models, features = load_models_and_features(Inputs(spark, data_dir), settings)
    recent_units_expr = f"{total(trailing_window('history', 'd', settings.forecast.history_days))} AS recent_units"
    forecasts = forecast_series(
        features, models, settings.forecast, *SEGMENT_KEY, "item_id", recent_units_expr
    )
    totals = forecasts.withColumn(
        "total", F.expr(total(f"transform(forecast, units -> {whole_units('units')})"))
    )
    # Filtering on the rank lets Spark keep only each segment's top rows per partition before the shuffle.
    rank_expr = "row_number() OVER (PARTITION BY store_id, cat_id ORDER BY total DESC, item_id) AS position"
    return totals.selectExpr(
        *SEGMENT_KEY, rank_expr, "item_id", "total", "recent_units"
    ).filter(f"position <= {count}")
