"""Build responses to forecast requests.

Requests overlap heavily: many share the same store, category and start date. Forecasts are therefore computed once
per series and origin (the last day of sales history before a request's start) and then aggregated per selection.
Requests are never joined directly to their series.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import long_date_label, short_date_label
from shelfcast.functions.history import total
from shelfcast.functions.scores import daily_average, whole_units
from shelfcast.functions.timeline import Timeline
from shelfcast.operators.features import FeatureSet
from shelfcast.operators.forecast import forecast_series
from shelfcast.operators.layout import disable_broadcast
from shelfcast.operators.models import ModelSet
from shelfcast.operators.requests import SELECTION, check_requests, selected_series
from shelfcast.operators.scoring import compute_global_scores
from shelfcast.operators.series import sum_arrays
from shelfcast.settings import ForecastSettings
from shelfcast.sources.schemas import SEGMENT_KEY
from shelfcast.sources.scratch import checkpoint

REPORT_COLUMNS = [
    "dates",
    "history",
    "predicted",
    "forecast",
    "total",
    "daily_avg",
    "peak",
    "peak_date",
]
DISPLAY_DAYS_TYPE = "array<struct<d: int, actual: bigint, fitted: double>>"


def with_forecast_summary(df: DataFrame) -> DataFrame:
    """Add ``total``, ``daily_avg``, ``peak`` and the earliest ``peak_day`` of a ``forecast`` from ``start_date``."""
    return df.selectExpr(
        "*", f"{total('forecast')} AS total", "array_max(forecast) AS peak"
    ).selectExpr(
        "*",
        f"{daily_average('total', 'size(forecast)')} AS daily_avg",
        "date_add(start_date, int(array_position(forecast, peak)) - 1) AS peak_day",
    )


def with_report_columns(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Add the remaining ``REPORT_COLUMNS`` from ``start_date``, ``forecast`` and ``shown`` (``DISPLAY_DAYS_TYPE``)."""
    forecast_days = f"transform(forecast, (units, ahead) -> {timeline.day_sql('start_date')} + ahead)"
    return with_forecast_summary(df).selectExpr(
        "*",
        f"transform(concat(shown.d, {forecast_days}), d -> {short_date_label(timeline.date_sql('d'))}) AS dates",
        "shown.actual AS history",
        "shown.fitted AS predicted",
        f"{long_date_label('peak_day')} AS peak_date",
    )


def build_responses(
    requests_df: DataFrame,
    index_df: DataFrame,
    features: FeatureSet,
    models: ModelSet,
    settings: ForecastSettings,
) -> DataFrame:
    """Return one response per request, with its ``status`` and either an ``error`` or the ``REPORT_COLUMNS``.

    ``index_df`` is the ``selection_index`` of the series in ``features``.
    """
    validated_df = check_requests(
        requests_df, index_df, features.dictionary, features.timeline, settings
    )
    return build_responses_from_validated(
        checkpoint(validated_df.drop("body")), features, models, settings
    )


def build_responses_from_validated(
    validated_df: DataFrame,
    features: FeatureSet,
    models: ModelSet,
    settings: ForecastSettings,
) -> DataFrame:
    """Like ``build_responses``, but for requests that have already been validated and have a ``status``."""
    timeline = features.timeline
    requests_df = validated_df.selectExpr(
        "*", SELECTION, f"{timeline.day_sql('start_date')} AS start"
    )
    valid_df = requests_df.filter("status = 'ok'").selectExpr(
        "*", f"least(start - 1, {timeline.days}) AS origin"
    )

    results_df = _answers(valid_df, features, models, settings)
    joined_df = valid_df.join(
        disable_broadcast(results_df), ["selection", "origin"]
    ).selectExpr(
        *validated_df.columns,
        f"filter(past, day -> day.d >= start - {settings.history_days}) AS shown",
        "slice(units, start - origin, horizon) AS forecast",
    )
    response_cols = [
        "request_id",
        "received_at",
        "status",
        "error",
        "start_date",
        "horizon",
    ]
    reports_df = with_report_columns(joined_df, timeline)
    rejected_df = validated_df.filter("status != 'ok'").select(response_cols)
    return reports_df.select(*response_cols, *REPORT_COLUMNS).unionByName(
        rejected_df, allowMissingColumns=True
    )


def _answers(
    valid_df: DataFrame,
    features: FeatureSet,
    models: ModelSet,
    settings: ForecastSettings,
) -> DataFrame:
    """For each selection and origin, return the history up to the origin (``past``) and the forecast ``units``."""
    horizons_df = valid_df.groupBy("selection", "origin").agg(
        F.expr("max(start + horizon - 1 - origin) AS steps"),
        F.min("request_id").alias("key"),
    )
    selections_df = checkpoint(
        horizons_df.groupBy("selection").agg(
            F.min("key").alias("key"),
            F.expr("map_from_entries(collect_list((origin, steps))) AS steps_from"),
            F.expr(f"min(origin) - {settings.history_days - 1} AS first_day"),
            F.max("origin").alias("last_day"),
        )
    )
    series_df = selected_series(features.series, selections_df).selectExpr(
        "*",
        "array_distinct(flatten(transform(wanted, ask -> map_keys(ask.steps_from)))) AS origins",
    )
    # Sort by segment: series in a segment share a model, and batches with fewer models are faster to forecast.
    selected_features = features.with_series(
        checkpoint(series_df.sortWithinPartitions(SEGMENT_KEY))
    )
    history_df = selections_df.join(
        disable_broadcast(_aggregate_history(selected_features, models, settings)),
        "key",
    ).selectExpr("selection", "key", "past", "explode(map_keys(steps_from)) AS origin")
    history_window = F.expr(
        f"filter(past, day -> day.d BETWEEN origin - {settings.history_days - 1} AND origin)"
    )
    return history_df.withColumn("past", history_window).join(
        disable_broadcast(_aggregate_forecasts(selected_features, models, settings)),
        ["key", "origin"],
    )


def _aggregate_history(
    features: FeatureSet, models: ModelSet, settings: ForecastSettings
) -> DataFrame:
    """Sum daily actual and fitted sales per selection.

    Totals are only guaranteed to be complete within the history window of each of the selection's origins.
    """
    days = f"flatten(transform(origins, origin -> sequence(greatest(origin - {settings.history_days - 1}, 1), origin)))"
    dates = F.expr(
        f"transform(array_distinct({days}), d -> {features.timeline.date_sql('d')})"
    )
    fitted_df = (
        compute_global_scores(features, models, dates, "wanted", "d", "sales")
        .selectExpr("d", "sales", "predicted", "inline(wanted)")
        .filter("d BETWEEN first_day AND last_day")
    )
    daily_df = fitted_df.groupBy("key", "d").agg(
        F.expr("coalesce(sum(sales), 0) AS actual"), F.sum("predicted").alias("fitted")
    )
    return daily_df.groupBy("key").agg(
        F.expr("sort_array(collect_list((d, actual, fitted))) AS past")
    )


def _aggregate_forecasts(
    features: FeatureSet, models: ModelSet, settings: ForecastSettings
) -> DataFrame:
    """Sum daily forecasts per selection and origin, converting each series' forecast to whole units first."""
    max_horizon_settings = ForecastSettings(
        horizon=settings.context_days + settings.max_horizon, cap=settings.cap
    )
    requested_steps = "filter(transform(wanted, ask -> (ask.key AS key, ask.steps_from[d] AS steps)), ask -> ask.steps > 0)"
    origins = F.expr(
        f"transform(origins, origin -> {features.timeline.date_sql('origin')})"
    )
    forecasts_df = forecast_series(
        features,
        models,
        max_horizon_settings,
        f"{requested_steps} AS asks",
        origins=origins,
        steps=f"array_max({requested_steps}.steps)",
    )
    units_df = forecasts_df.selectExpr(
        "d AS origin", "forecast", "inline(asks)"
    ).selectExpr("key", "origin", "slice(forecast, 1, steps) AS units")
    totals_df = sum_arrays(units_df, ["key", "origin"], ["units"], each=whole_units)
    return totals_df.withColumn("units", F.expr("cast(units AS array<bigint>)"))
