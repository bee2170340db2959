"""Builds a report for every selection available to planners, forecasting from the day after the history ends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.scores import score_to_units, whole_units
from shelfcast.operators.features import FeatureSet
from shelfcast.operators.forecast import forecast_series
from shelfcast.operators.layout import disable_broadcast
from shelfcast.operators.models import ModelSet
from shelfcast.operators.scoring import compute_packed_scores
from shelfcast.operators.series import sum_arrays
from shelfcast.settings import ForecastSettings
from shelfcast.sources.schemas import SEGMENT_KEY
from shelfcast.sources.scratch import checkpoint

# Placeholder for a rolled-up dimension. A real label may have the same value, so use ``level`` to distinguish them.
WILDCARD = "*"

_ARRAY_COLUMN_TYPES = {
    "history": "array<bigint>",
    "predicted": "array<double>",
    "forecast": "array<bigint>",
}


def build_selection_reports(
    features: FeatureSet, models: ModelSet, settings: ForecastSettings
) -> DataFrame:
    """Return one row per item, department and category of each store, with ``level``, labels and ``series_count``.

    ``history`` holds recent sales and ``predicted`` the global model's fitted values for them. ``forecast`` holds whole
    units over the maximum horizon, starting at ``start_date`` and produced by ``model_id``. Each series is forecast
    once. Items are then rolled up to departments and departments to categories, so all levels are consistent.
    """
    timeline = features.timeline
    label_cols = [*SEGMENT_KEY, "dept_id", "item_id"]
    global_features = features.with_columns(
        f"array({models.global_model.model_id}L) AS model_ids"
    )
    history_df = compute_packed_scores(
        global_features, models, timeline.last_dates(settings.history_days)
    ).selectExpr(
        "id",
        "transform(days, d -> bigint(coalesce(history[d - 1], 0))) AS history",
        f"transform(scores, of_day -> {score_to_units('of_day[0]')}) AS predicted",
    )
    max_horizon_settings = ForecastSettings(
        horizon=settings.max_horizon, cap=settings.cap
    )
    forecast_df = forecast_series(
        features, models, max_horizon_settings, "id", *label_cols
    ).selectExpr(
        "id",
        *label_cols,
        "model_id",
        f"transform(forecast, units -> bigint({whole_units('units')})) AS forecast",
    )
    joined = forecast_df.join(disable_broadcast(history_df), "id").drop("id")
    items = checkpoint(joined.selectExpr("'item' AS level", "*", "1L AS series_count"))
    departments = checkpoint(_roll_up_reports(items, "dept", [*SEGMENT_KEY, "dept_id"]))
    categories = _roll_up_reports(departments, "cat", SEGMENT_KEY).withColumn(
        "dept_id", F.lit(WILDCARD)
    )
    start_date = F.lit(timeline.date(timeline.days + 1)).alias("start_date")
    reports = items.unionByName(departments).unionByName(categories)
    return reports.select(
        "level",
        *label_cols,
        "series_count",
        "model_id",
        start_date,
        *_ARRAY_COLUMN_TYPES,
    )


def _roll_up_reports(
    reports: DataFrame, level: str, label_cols: list[str]
) -> DataFrame:
    history_size_expr = "size(history) AS days"
    forecast_size_expr = "size(forecast) AS ahead"
    measures_expr = (
        "concat(array(series_count), history, predicted, forecast) AS figures"
    )
    group_keys = [*label_cols, "model_id", "days", "ahead"]
    sums = sum_arrays(
        reports.selectExpr(
            *label_cols,
            "model_id",
            history_size_expr,
            forecast_size_expr,
            measures_expr,
        ),
        group_keys,
        ["figures"],
    )
    slice_args = ("2, days", "days + 2, days", "2 * days + 2, ahead")
    array_exprs = (
        f"cast(slice(figures, {args}) AS {data_type}) AS {name}"
        for (name, data_type), args in zip(_ARRAY_COLUMN_TYPES.items(), slice_args)
    )
    return sums.selectExpr(
        f"'{level}' AS level",
        *label_cols,
        f"'{WILDCARD}' AS item_id",
        "model_id",
        "bigint(figures[0]) AS series_count",
        *array_exprs,
    )
