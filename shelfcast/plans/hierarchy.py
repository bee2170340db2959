"""Jobs that aggregate sales, forecasts and error metrics at all twelve hierarchy levels."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.scores import blend, local_score, whole_units
from shelfcast.operators.forecast import forecast_series
from shelfcast.operators.hierarchy import (
    NODE,
    level_errors,
    node_errors,
    node_sales,
    node_series,
    node_weights,
    with_nodes,
    with_revenue,
)
from shelfcast.operators.scoring import compute_packed_scores
from shelfcast.operators.series import sum_by_position
from shelfcast.plans.common import (
    load_priced_series,
    load_series,
    load_models_and_features,
)
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import SERIES_LABELS


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per hierarchy node, with the count of series whose sales are null that day."""
    inputs = Inputs(spark, data_dir)
    return node_sales(load_series(inputs), inputs.timeline)


def hierarchy_weights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Weight each node by its revenue over the last training days. Weights sum to 1 across all nodes."""
    inputs = Inputs(spark, data_dir)
    train_end = settings.split.train_end(inputs.days)
    series = load_priced_series(
        inputs, train_end - settings.split.weight_days + 1, train_end
    )
    return node_weights(with_revenue(series, inputs.timeline, settings.split))


def hierarchy_node_errors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each node's RMSSE on the last validation period, using blended predictions aggregated bottom-up."""
    return _compute_node_errors(Inputs(spark, data_dir), settings).selectExpr(
        *NODE, "blend_mse AS mse", "scale", "blend_rmsse AS rmsse"
    )


def hierarchy_wrmsse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return WRMSSE per level and overall for the blend and for a naive baseline that repeats the previous period."""
    return level_errors(
        _compute_node_errors(Inputs(spark, data_dir), settings), ["blend", "naive"]
    )


def hierarchy_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the batch forecast bottom-up, both unrounded and in whole units, so that all levels are coherent."""
    inputs = Inputs(spark, data_dir)
    models, features = load_models_and_features(inputs, settings)
    forecasts = forecast_series(features, models, settings.forecast, *SERIES_LABELS)
    rounded_df = forecasts.selectExpr(
        "*", f"transform(forecast, units -> {whole_units('units')}) AS units"
    )
    date_expr = inputs.timeline.date_sql(f"position + {inputs.days + 1}")
    return sum_by_position(
        with_nodes(rounded_df), NODE, ["forecast", "units"]
    ).selectExpr(*NODE, f"{date_expr} AS date", "forecast", "bigint(units) AS units")


def _compute_node_errors(inputs: Inputs, settings: Settings) -> DataFrame:
    models, features = load_models_and_features(inputs, settings)
    timeline = features.timeline
    split = settings.split
    routed_features = features.with_series(
        models.route_all(with_revenue(features.series, timeline, split))
    )
    blend_expr = blend(
        settings.forecast.local_weight, "of_day[0]", local_score("of_day")
    )
    predicted_expr = f"zip_with(days, scores, (d, of_day) -> nvl2(history[d - 1], {blend_expr}, 0D)) AS predicted"
    series = compute_packed_scores(
        routed_features, models, timeline.last_dates(split.valid_days)
    ).selectExpr("*", predicted_expr)
    scored_days_expr = (
        f"sequence({split.valid1_end(timeline.days) + 1}, {timeline.days})"
    )
    naive_expr = f"transform({scored_days_expr}, d -> coalesce(get(history, d - {split.valid_days + 1}), 0D))"
    return node_errors(
        node_series(series, timeline.days),
        timeline.days,
        split,
        {"blend": "predicted", "naive": naive_expr},
    )
