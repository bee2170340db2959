"""Scoring and forecasting with a custom predictor instead of the tree models."""

from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from shelfcast.functions.dates import DATE_FEATURES
from shelfcast.kernels.arrow import list_lengths, to_list_array
from shelfcast.kernels.recursion import forecast_batch
from shelfcast.kernels.vectors import explode_days, slice_batches
from shelfcast.operators.features import FeatureSet
from shelfcast.operators.forecast import prepare_forecast_inputs
from shelfcast.operators.series import unpack
from shelfcast.settings import ForecastSettings


class Predictor(Protocol):
    """A model that predicts ``ln(1 + sales)``. It must be picklable and small enough to send to every task."""

    features: Sequence[str]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return one score per row, with columns ordered as in ``features``. Null or missing features are 0."""


def score_with_predictor(
    features: FeatureSet, predictor: Predictor, dates: Column | None = None
) -> DataFrame:
    """Score each series on the ``dates`` array, or on all days by default.

    Returns ``id``, ``date``, day number ``d``, ``sales`` and ``score``.
    """
    vectorizer = features.vectorizer()
    scorer = _make_aligned_scorer(predictor, features.names)

    def compute_scores(batch: pa.RecordBatch) -> pa.Array:
        vectors = vectorizer.vectors(
            batch, vectorizer.sales(batch), *explode_days(batch)
        )
        return to_list_array(scorer(vectors), list_lengths(batch["days"]))

    return (
        _map_series_in_arrow(features.for_models(dates), compute_scores)
        .selectExpr("*", "inline(arrays_zip(days, result)) AS (d, score)")
        .selectExpr(
            "id",
            f"{features.timeline.date_sql('d')} AS date",
            "d",
            "history[d - 1] AS sales",
            "score",
        )
    )


def forecast_with_predictor(
    features: FeatureSet, predictor: Predictor, settings: ForecastSettings
) -> DataFrame:
    """Forecast from the end of the history, returning ``id``, origin ``d`` and the ``forecast`` array per series.

    This is the counterpart of ``forecast_series`` for a custom predictor.
    """
    vectorizer = features.vectorizer(settings.horizon)
    scorer = _make_aligned_scorer(predictor, features.names)

    def compute_forecasts(batch: pa.RecordBatch) -> pa.Array:
        return forecast_batch(
            batch, lambda vectors, _: scorer(vectors), vectorizer, DATE_FEATURES
        )

    origins_df = unpack(
        features.series, features.timeline, features.timeline.last_dates(1)
    )
    inputs_df = prepare_forecast_inputs(
        features.with_series(origins_df), settings.horizon, settings.cap
    )
    return _map_series_in_arrow(inputs_df, compute_forecasts).selectExpr(
        "id", "days[0] AS d", "result AS forecast"
    )


def _make_aligned_scorer(
    predictor: Predictor, feature_names: list[str]
) -> Callable[[np.ndarray], np.ndarray]:
    def score(vectors: np.ndarray) -> np.ndarray:
        values_by_name = dict(zip(feature_names, vectors))
        zeros = np.zeros(vectors.shape[1])
        feature_matrix = np.column_stack(
            [values_by_name.get(name, zeros) for name in predictor.features]
        )
        return np.asarray(predictor.predict(feature_matrix), dtype=float)

    return score


def _map_series_in_arrow(
    series_df: DataFrame, batch_fn: Callable[[pa.RecordBatch], pa.Array]
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.select(["id", "history", "days"]).append_column(
                "result", batch_fn(batch)
            )

    return series_df.mapInArrow(
        map_batches,
        "id string, history array<int>, days array<int>, result array<double>",
    )
