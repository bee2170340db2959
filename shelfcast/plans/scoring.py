"""Jobs that score historical data with the released models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.scores import blend
from shelfcast.operators.features import FeatureSet
from shelfcast.operators.importance import compute_feature_ablation
from shelfcast.operators.models import FIRST_MEMBER, SECOND_MEMBER, ModelIndex
from shelfcast.operators.scoring import (
    explode_model_scores,
    compute_ensemble_scores,
    compute_global_scores,
    compute_loss_by_round,
    score,
)
from shelfcast.operators.splits import get_split_ranges
from shelfcast.plans.common import (
    load_global_model_and_features,
    load_model_index,
    load_models_and_features,
    resolve_output_dir,
)
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import SEGMENT_KEY
from shelfcast.stores.models import ModelStore


def score_global_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the global model's score and predicted units for every series and day."""
    models, features = load_global_model_and_features(Inputs(spark, data_dir), settings)
    return compute_global_scores(features, models, None, "id", "date", "sales")


def fitted_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return actual daily sales and the global model's fitted values per store and department, for charting."""
    models, features = load_global_model_and_features(Inputs(spark, data_dir), settings)
    group_cols = [*SEGMENT_KEY, "dept_id", "date"]
    return (
        compute_global_scores(features, models, None, *group_cols, "sales")
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("series_count"),
            F.expr("count_if(sales IS NULL) AS unknown_count"),
            F.expr("coalesce(sum(sales), 0) AS actual"),
            F.sum("predicted").alias("fitted"),
        )
    )


def blend_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the last validation period by blending the global model with the mean of each segment's models."""
    models, features = load_models_and_features(Inputs(spark, data_dir), settings)
    scores = compute_ensemble_scores(
        features,
        models,
        features.timeline.last_dates(settings.split.valid_days),
        "id",
        "date",
        "sales",
    )
    return scores.selectExpr(
        "*", f"{blend(settings.forecast.local_weight)} AS predicted"
    )


def route_models(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Route each segment to its own model or the global fallback. Models without series are marked ``unused``."""
    inputs = Inputs(spark, data_dir)
    models = load_model_index(inputs, settings)
    series_keys = inputs.sales_wide.select(*SEGMENT_KEY, "id")
    model_segments = models.only(FIRST_MEMBER).models.select(SEGMENT_KEY).dropna()
    segments = (
        series_keys.unionByName(model_segments, allowMissingColumns=True)
        .groupBy(SEGMENT_KEY)
        .agg(F.count("id").alias("series_count"))
    )
    is_global = f"model_id = {models.global_model.model_id}"
    route_expr = f"CASE WHEN series_count = 0 THEN 'unused' WHEN {is_global} THEN 'global' ELSE 'segment' END"
    return models.route(segments).selectExpr("*", f"{route_expr} AS route")


def model_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save the input models to a store, reload them, and report each model's size and mean score on the latest day."""
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    models, features = load_models_and_features(inputs, settings)
    ModelStore(spark, output_dir).save(models, features)

    loaded_models = ModelStore(spark, output_dir).load()
    latest_scores = score(
        features.with_series(loaded_models.route_all(features.series)),
        loaded_models,
        features.timeline.last_dates(1),
    )
    score_stats = (
        explode_model_scores(latest_scores)
        .groupBy("model_id")
        .agg(F.expr("count(*) AS series_count"), F.expr("avg(score) AS mean_score"))
    )
    model_sizes = loaded_models.nodes.groupBy("model_id").agg(
        F.expr("count_if(node = 0) AS tree_count"),
        F.expr("count(*) AS node_count"),
        F.expr("count_if(feature_index < 0) AS leaf_count"),
    )
    summary_df = (
        loaded_models.models.drop("base_score")
        .join(model_sizes, "model_id", "left")
        .join(score_stats, "model_id", "left")
    )
    return summary_df.fillna(
        0, ["tree_count", "node_count", "leaf_count", "series_count"]
    )


def validation_loss_curves(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each released model's validation loss per boosting round, flagging the best round for early stopping.

    A segment's second model is evaluated on the second validation period, all others on the first.
    """
    models, features = load_models_and_features(Inputs(spark, data_dir), settings)
    validation_features, dates = _get_validation_inputs(features, models, settings)
    losses = compute_loss_by_round(
        validation_features, models, dates, settings.boosting.power
    )
    return losses.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY model_id ORDER BY loss, round) = 1 AS is_best",
    )


def feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute feature importance for each released model by ablating one feature at a time.

    Returns one row per model and listed feature: its ``splits``, the model's validation ``loss`` with and without it,
    and the ``mean_shift`` of the predicted units. An ablated feature is set to 0, without retraining. Models are
    evaluated on the same rows as in ``validation_loss_curves``.
    """
    models, features = load_models_and_features(Inputs(spark, data_dir), settings)
    validation_features, dates = _get_validation_inputs(features, models, settings)
    return compute_feature_ablation(
        validation_features, models, dates, settings.boosting.power
    )


def _get_validation_inputs(
    features: FeatureSet, models: ModelIndex, settings: Settings
) -> tuple[FeatureSet, Column]:
    """Return one row per series and validation period with the ``model_ids`` to evaluate, and that period's dates."""
    second_members = models.only(SECOND_MEMBER).models.selectExpr(
        *SEGMENT_KEY, "model_id AS second_model"
    )
    routed_df = models.route_all(features.series).join(
        second_members, SEGMENT_KEY, "left"
    )
    valid1_models_expr = "filter(model_ids, model -> NOT model <=> second_model)"
    valid2_models_expr = "array_compact(array(second_model))"
    series_by_period = routed_df.selectExpr(
        *features.series.columns,
        f"inline(array((false, {valid1_models_expr}), (true, {valid2_models_expr}))) AS (is_second, model_ids)",
    )
    splits = get_split_ranges(features.timeline.days, settings.split)
    valid1_dates, valid2_dates = (
        features.timeline.dates(splits[name].start, splits[name].stop - 1)
        for name in ("valid1", "valid2")
    )
    dates = F.when(F.col("is_second"), valid2_dates).otherwise(valid1_dates)
    return features.with_series(series_by_period.filter("size(model_ids) > 0")), dates
