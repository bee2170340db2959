"""Recursive multi-step forecasting, where each prediction is an input to the following steps.

Each day depends on the previous one, which a window function cannot express. Series are independent, however, so a
single pass over one row per series computes all steps, regardless of the horizon.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from shelfcast.functions.dates import DATE_FEATURES
from shelfcast.functions.scores import whole_units
from shelfcast.functions.timeline import Timeline
from shelfcast.kernels.arrow import values
from shelfcast.kernels.forest import Forest
from shelfcast.kernels.recursion import forecast_batch
from shelfcast.operators.features import FeatureSet
from shelfcast.operators.models import ModelSet
from shelfcast.operators.scoring import with_model_output
from shelfcast.operators.series import unpack
from shelfcast.settings import ForecastSettings


def forecast_series(
    features: FeatureSet,
    models: ModelSet,
    settings: ForecastSettings,
    *passthrough_cols: str,
    origins: Column | None = None,
    steps: str | None = None,
    cap: str | None = None,
    follow_plans: bool = False,
) -> DataFrame:
    """Return ``passthrough_cols``, origin day ``d``, ``model_id`` and the ``forecast`` array per series and origin.

    Each step starts from the features at the origin. Date parts, lags and rolling features are updated at each step
    and never use actual sales after the origin. A series uses its segment's model unless it has a ``model_id``.

    Args:
        passthrough_cols: SQL expressions over the series and its origin to include in the output.
        origins: Array of forecast origins (last observed dates). Defaults to the end of the history.
        steps: SQL expression for the number of days to forecast per row. Defaults to the full horizon.
        cap: SQL expression for a row's maximum units per day. Defaults to ``settings.cap``.
        follow_plans: Use the calendar and price features of future days instead of holding the origin's constant.
    """
    timeline = features.timeline
    if (
        follow_plans
        and timeline.date(timeline.days + settings.horizon) > timeline.calendar_end
    ):
        raise ValueError(
            f"the calendar ends on {timeline.calendar_end}, within the {settings.horizon}-day horizon"
        )
    vectorizer = features.vectorizer(settings.horizon)
    date_feature_names = None if follow_plans else list(DATE_FEATURES)

    def predict_batch(series: pa.RecordBatch, forest: Forest) -> pa.Array:
        model_ids, cache = values(series["model_ids"]), {}

        def score(vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
            return np.exp(
                forest.margins(vectors, np.arange(len(rows)), model_ids[rows], cache)
            )

        return forecast_batch(series, score, vectorizer, date_feature_names)

    routed = (
        features.series
        if "model_id" in features.series.columns
        else models.route(features.series)
    )
    origin_rows = unpack(
        routed, timeline, timeline.last_dates(1) if origins is None else origins
    ).selectExpr(
        "*",
        "array(model_id) AS model_ids",
        f"struct({', '.join([*passthrough_cols, 'd', 'model_id'])}) AS kept",
    )
    inputs = prepare_forecast_inputs(
        features.with_series(origin_rows),
        steps or settings.horizon,
        cap or settings.cap,
        "model_ids",
        "kept",
    )
    forecasts = with_model_output(
        inputs,
        models,
        features.names,
        ["kept"],
        "forecast",
        ArrayType(DoubleType()),
        predict_batch,
    )
    return forecasts.select("kept.*", "forecast")


def prepare_forecast_inputs(
    features: FeatureSet, steps: int | str, cap: float | str, *passthrough_cols: str
) -> DataFrame:
    """Select forecast inputs for series at an origin ``date`` and ``d``, trimming ``history`` to the lookback."""
    lookback = features.settings.lookback
    return features.for_models(F.array("date")).selectExpr(
        "id",
        "days",
        *features.vector_inputs,
        f"slice(concat(array_repeat(int(NULL), {lookback}), history), d + 1, {lookback}) AS history",
        f"int({steps}) AS steps",
        f"double({cap}) AS cap" if isinstance(cap, str) else f"double('{cap}') AS cap",
        *passthrough_cols,
    )


def get_backtest_origins(timeline: Timeline, horizon: int, count: int) -> list[int]:
    """Return up to ``count`` origin days, latest first, whose consecutive horizons run to the end of the history."""
    return list(range(timeline.days - horizon, 0, -horizon)[:count])


def explode_forecasts(forecasts: DataFrame, features: FeatureSet) -> DataFrame:
    """Explode forecasts into one row per ``step``, with its ``date``, ``forecast`` and whole-number ``units``."""
    other_cols = [name for name in forecasts.columns if name != "forecast"]
    return forecasts.selectExpr(
        *other_cols, "posexplode(forecast) AS (position, forecast)"
    ).selectExpr(
        *other_cols,
        "position + 1 AS step",
        f"{features.timeline.date_sql('d + position + 1')} AS date",
        "forecast",
        f"{whole_units('forecast')} AS units",
    )
