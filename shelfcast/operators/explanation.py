"""Forecast explanations: decompose each forecast's margin into the Shapley values of its model's features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import DATE_FEATURES
from shelfcast.functions.literals import collect_bounded, collection_literal
from shelfcast.kernels.arrow import list_lengths, to_list_array, values
from shelfcast.kernels.forest import Forest
from shelfcast.kernels.recursion import forecast_batch
from shelfcast.kernels.shapley import explain
from shelfcast.kernels.vectors import explode_days
from shelfcast.operators.features import FeatureSet
from shelfcast.operators.forecast import prepare_forecast_inputs
from shelfcast.operators.models import FIRST_MEMBER, GLOBAL_MEMBER, ModelSet
from shelfcast.operators.scoring import apply_models
from shelfcast.operators.series import unpack
from shelfcast.operators.tree_runs import pack_runs
from shelfcast.settings import ForecastSettings
from shelfcast.sources.scratch import materialize

# Maximum number of model features that may be missing from the feature table.
MAX_ABSENT_FEATURES = 1000


def with_background_cover(features: FeatureSet, models: ModelSet) -> ModelSet:
    """Return the forecasting models with each node's ``cover``: the number of background rows that reach it.

    The background dataset is every day of all series for the global model, and of the segment's series otherwise.
    """
    vectorizer = features.vectorizer()
    forecast_models = models.only(GLOBAL_MEMBER, FIRST_MEMBER)

    def count_node_visits(series: pa.RecordBatch, forest: Forest) -> pa.RecordBatch:
        (series_indices, _), (sales, feature_grids) = explode_days(
            series
        ), vectorizer.grid(series)
        model_ids = series["model_ids"].take(series_indices)
        vectors = np.array(
            [np.broadcast_to(grid, sales.shape) for grid in feature_grids]
        ).reshape(len(feature_grids), -1)
        row_indices = np.repeat(np.arange(len(series_indices)), list_lengths(model_ids))
        return pa.record_batch(
            forest.visits(vectors, row_indices, forest.positions(values(model_ids)))
        )

    model_ids_expr = F.expr(
        f"array_distinct(array({models.global_model.model_id}L, model_id))"
    )
    routed = features.with_series(
        models.route(features.series).withColumn("model_ids", model_ids_expr)
    )
    schema = "model_id bigint, tree bigint, node int, rows bigint"
    visits = apply_models(
        routed.for_models(), forecast_models, features.names, count_node_visits, schema
    )
    covers = visits.groupBy("model_id", "tree", "node").agg(
        F.sum("rows").alias("cover")
    )
    nodes_with_cover = forecast_models.nodes.join(
        covers, ["model_id", "tree", "node"], "left"
    ).fillna(0, "cover")
    return ModelSet(forecast_models.models, materialize(pack_runs(nodes_with_cover)))


def explain_forecasts(
    features: FeatureSet, models: ModelSet, settings: ForecastSettings
) -> DataFrame:
    """Return the batch forecast per ``id`` and ``date``, with its ``baseline`` margin and feature ``contributions``.

    Contributions follow the order of the model's ``features`` and, with the baseline, sum to the forecast's margin.
    Each step is explained using its own input features, so its lags may be earlier forecasts. One pass over the
    history computes the background cover, and one pass over the series computes the forecasts and explanations.
    """
    missing_df = (
        models.models.selectExpr("explode(features) AS name")
        .filter(~F.col("name").isin(features.names))
        .distinct()
    )
    missing_names = sorted(
        row.name
        for row in collect_bounded(
            missing_df, MAX_ABSENT_FEATURES, "unknown feature names"
        )
    )
    feature_names = features.names + missing_names
    vectorizer = features.vectorizer(settings.horizon)

    def explain_batch(series: pa.RecordBatch, forest: Forest) -> pa.RecordBatch:
        model_ids = values(series["model_ids"])
        step_vectors = []

        def score(vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
            step_vectors.append(np.pad(vectors, ((0, len(missing_names)), (0, 0))))
            return np.exp(forest.margins(step_vectors[-1], rows, model_ids))

        forecast = forecast_batch(series, score, vectorizer, list(DATE_FEATURES))
        vectors = np.stack(step_vectors, axis=-1).reshape(len(feature_names), -1)
        series_indices, step_indices = np.divmod(
            np.arange(vectors.shape[1], dtype=np.int32), len(step_vectors)
        )
        baselines = np.empty(len(series_indices))
        contributions = np.empty((len(series_indices), len(feature_names)))
        for model_index in forest.positions(np.unique(model_ids)):
            model_rows = np.flatnonzero(
                model_ids[series_indices] == forest.model_ids[model_index]
            )
            baselines[model_rows], contributions[model_rows] = explain(
                forest, model_index, vectors[:, model_rows]
            )
        positions = series["positions"].take(series_indices)
        ordered_contributions = contributions[
            np.repeat(np.arange(len(series_indices)), list_lengths(positions)),
            values(positions),
        ]
        key_cols = {
            "id": series["id"].take(series_indices),
            "step": step_indices + 1,
            "model_id": model_ids[series_indices],
        }
        explanation_cols = {
            "baseline": baselines,
            "contributions": to_list_array(
                ordered_contributions, list_lengths(positions)
            ),
        }
        return pa.record_batch(
            key_cols | {"forecast": forecast.flatten()} | explanation_cols
        )

    position_by_name = collection_literal(
        {name: position for position, name in enumerate(feature_names)},
        "map<string, int>",
    )
    feature_positions = models.models.select(
        "model_id",
        F.transform("features", lambda name: position_by_name[name]).alias("positions"),
    )
    routed = models.route(features.series).join(feature_positions, "model_id", "left")
    origin_features = features.with_series(
        unpack(routed, features.timeline, features.timeline.last_dates(1))
    )
    inputs = prepare_forecast_inputs(
        origin_features,
        settings.horizon,
        settings.cap,
        "array(model_id) AS model_ids",
        "positions",
    )
    schema = "id string, step int, model_id bigint, forecast double, baseline double, contributions array<double>"
    explanations = apply_models(
        inputs,
        with_background_cover(features, models),
        feature_names,
        explain_batch,
        schema,
    )
    date_expr = features.timeline.date_sql(f"{features.timeline.days} + step")
    return explanations.selectExpr(
        "id", f"{date_expr} AS date", *explanations.columns[1:]
    )
