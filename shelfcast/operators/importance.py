"""Feature importance for tree models: split counts and feature ablation."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.kernels.arrow import list_lengths, values
from shelfcast.kernels.forest import Forest
from shelfcast.kernels.tweedie import tweedie_loss
from shelfcast.kernels.vectors import explode_days
from shelfcast.operators.features import FeatureSet
from shelfcast.operators.models import ModelSet
from shelfcast.operators.scoring import apply_models
from shelfcast.sources.scratch import materialize


def count_feature_splits(models: ModelSet) -> DataFrame:
    """Count the nodes that split on each ``feature`` of each model, as ``splits``."""
    model_features = models.models.selectExpr(
        "model_id", "posexplode(features) AS (feature_index, feature)"
    )
    split_counts = models.nodes.groupBy("model_id", "feature_index").count()
    joined = model_features.join(split_counts, ["model_id", "feature_index"], "left")
    return joined.selectExpr("model_id", "feature", "coalesce(count, 0L) AS splits")


def compute_feature_ablation(
    features: FeatureSet, models: ModelSet, dates: Column, power: float
) -> DataFrame:
    """Extend ``count_feature_splits`` with the effect of zeroing each feature on the model's rows with known sales.

    ``loss`` and ``loss_without`` are mean Tweedie losses over ``row_count`` rows, and ``mean_shift`` is the mean
    absolute change in predicted units. Models without such rows are omitted. All features are evaluated in one pass.
    """
    metrics = materialize(_aggregate_ablation_metrics(features, models, dates, power))
    baseline_losses = metrics.groupBy("model_id").agg(
        F.max("rows").alias("row_count"), F.max("loss").alias("loss")
    )
    effects = metrics.select("model_id", "feature", "added_loss", "shift")
    return (
        count_feature_splits(models)
        .join(baseline_losses, "model_id")
        .join(effects, ["model_id", "feature"], "left")
        .selectExpr(
            "model_id",
            "feature",
            "splits",
            "row_count",
            "loss / row_count AS loss",
            "(loss + coalesce(added_loss, 0D)) / row_count AS loss_without",
            "coalesce(shift, 0D) / row_count AS mean_shift",
        )
    )


def _aggregate_ablation_metrics(
    features: FeatureSet, models: ModelSet, dates: Column, power: float
) -> DataFrame:
    vectorizer = features.vectorizer()
    feature_names = features.names

    def ablate_batch(series: pa.RecordBatch, forest: Forest) -> pa.RecordBatch:
        labelled_rows, labels, vectors = vectorizer.labelled(series)
        model_id_lists = series["model_ids"].take(
            explode_days(series)[0][labelled_rows]
        )
        row_indices = np.repeat(np.arange(len(labels)), list_lengths(model_id_lists))
        model_ids = values(model_id_lists)
        margins = forest.margins(vectors, row_indices, model_ids)
        losses = tweedie_loss(labels[row_indices], margins, power)
        predicted_units = np.expm1(np.exp(margins))
        margin_deltas = forest.changes_without(
            vectors, row_indices, forest.positions(model_ids)
        )
        pair_indices, feature_indices = np.nonzero(margin_deltas)
        ablated_margins = (
            margins[pair_indices] + margin_deltas[pair_indices, feature_indices]
        )

        unique_model_ids, model_indices = np.unique(model_ids, return_inverse=True)
        added_loss, shift = np.zeros((2, len(unique_model_ids) * len(feature_names)))
        flat_indices = (
            model_indices[pair_indices] * len(feature_names) + feature_indices
        )
        np.add.at(
            added_loss,
            flat_indices,
            tweedie_loss(labels[row_indices[pair_indices]], ablated_margins, power)
            - losses[pair_indices],
        )
        np.add.at(
            shift,
            flat_indices,
            np.abs(np.expm1(np.exp(ablated_margins)) - predicted_units[pair_indices]),
        )
        model_metrics = {
            "model_id": unique_model_ids,
            "rows": np.bincount(model_indices),
            "loss": np.bincount(model_indices, losses).astype(float),
        }
        feature_metrics = {
            "feature": pa.array(feature_names * len(unique_model_ids), pa.string()),
            "added_loss": added_loss,
            "shift": shift,
        }
        return pa.record_batch(
            {
                name: column.repeat(len(feature_names))
                for name, column in model_metrics.items()
            }
            | feature_metrics
        )

    schema = "model_id bigint, rows bigint, loss double, feature string, added_loss double, shift double"
    grouped_partials = apply_models(
        features.for_models(dates), models, feature_names, ablate_batch, schema
    ).groupBy("model_id", "feature")
    return grouped_partials.agg(
        *(F.sum(name).alias(name) for name in ("rows", "loss", "added_loss", "shift"))
    )
