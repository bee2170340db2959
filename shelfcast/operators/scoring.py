"""Applies tree models to packed series."""

from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructField, StructType

from shelfcast.functions.history import lagged_sales
from shelfcast.functions.literals import collection_literal
from shelfcast.functions.scores import local_score, score_to_units
from shelfcast.kernels.arrow import list_lengths, to_list_array, values
from shelfcast.kernels.forest import BYTES_PER_NODE, Forest
from shelfcast.kernels.tweedie import tweedie_loss
from shelfcast.kernels.vectors import explode_days, slice_batches
from shelfcast.operators.features import FeatureSet
from shelfcast.operators.layout import (
    disable_broadcast,
    get_shuffle_partitions,
    repartition_by_keys,
)
from shelfcast.operators.models import GLOBAL_MEMBER, ModelIndex, ModelSet
from shelfcast.sources.schemas import quote_identifier
from shelfcast.sources.scratch import checkpoint, materialize

# Target number of series per model replica when the models are too large to broadcast.
SERIES_PER_MODEL_COPY = 20_000
# Maximum model bytes shuffled to one task. A segment's two models of 3,000 trees with 1,024 leaves take 442 MB.
MAX_TASK_MODEL_BYTES = 1 << 30

Kernel = Callable[[pa.RecordBatch, Forest], pa.RecordBatch]


def apply_models(
    series: DataFrame,
    models: ModelSet,
    names: list[str],
    kernel: Kernel,
    schema: StructType | str,
) -> DataFrame:
    """Apply ``kernel`` to each Arrow batch of ``series``, passing a forest that contains the batch's models.

    Args:
        series: Output of ``FeatureSet.for_models``, including the ``model_ids`` array.
        names: Feature names, in feature vector order.
        schema: Schema of the batches that ``kernel`` returns.
    """
    broadcast_forest = models.shared_forest
    if broadcast_forest is None:
        return _apply_models_with_shuffle(series, models, names, kernel, schema)

    def apply_to_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        forest = Forest(*broadcast_forest.value).over(names)
        return (kernel(batch, forest) for batch in slice_batches(batches))

    return series.mapInArrow(apply_to_partition, schema)


def _apply_models_with_shuffle(
    series: DataFrame,
    models: ModelSet,
    names: list[str],
    kernel: Kernel,
    schema: StructType | str,
) -> DataFrame:
    """Cogroup series with their models' tree runs and apply ``kernel``, salting the keys to mitigate skew.

    The global model is still broadcast if it fits on its own, since it would otherwise be replicated to every group.
    """
    group_keys = ["model_ids", "salt"]
    broadcast_forest = models.shared_global_forest
    shuffled_models = (
        replace(models, models=models.models.filter(f"member != {GLOBAL_MEMBER}"))
        if broadcast_forest
        else models
    )
    salt_counts = _compute_salt_counts(series, shuffled_models)
    salted_series = series.join(salt_counts, "model_ids", "left").selectExpr(
        *series.columns, "pmod(xxhash64(id), copies) AS salt"
    )
    required_runs = shuffled_models.described_runs.join(
        salt_counts.withColumn("model_id", F.explode("model_ids")), "model_id"
    )
    replicated_runs = required_runs.withColumn(
        "salt", F.expr("explode(sequence(0L, copies - 1))")
    )

    def apply_to_group(rows: pa.Table, runs: pa.Table) -> pa.Table:
        if not len(rows):
            return pa.table({})
        forests = [Forest(*broadcast_forest.value)] if broadcast_forest else []
        if len(runs):
            forests.append(Forest.from_runs(runs))
        forest = Forest.combine(forests).over(names)
        batches = slice_batches(rows.drop_columns("salt").to_batches())
        return pa.Table.from_batches([kernel(batch, forest) for batch in batches])

    return (
        repartition_by_keys(salted_series, *group_keys)
        .groupBy(group_keys)
        .cogroup(replicated_runs.groupBy(group_keys))
        .applyInArrow(apply_to_group, schema)
    )


def _compute_salt_counts(series: DataFrame, shuffled_models: ModelSet) -> DataFrame:
    """Return the number of salt buckets per ``model_ids`` array. Raise if a group's models exceed the task limit."""
    series_counts = (
        series.groupBy("model_ids")
        .count()
        .withColumn("model_id", F.explode_outer("model_ids"))
    )
    group_sizes = series_counts.join(shuffled_models.sizes, "model_id", "left").groupBy(
        "model_ids", "count"
    )
    group_sizes = materialize(
        group_sizes.agg(
            F.expr(f"zeroifnull(sum(node_count)) * {BYTES_PER_NODE} AS bytes")
        )
    )
    if oversized := group_sizes.filter(F.col("bytes") > MAX_TASK_MODEL_BYTES).first():
        raise ValueError(
            f"the models {oversized.model_ids} take {oversized.bytes:,} bytes, and a task may get {MAX_TASK_MODEL_BYTES:,}"
        )
    # Groups that only use the broadcast model have no replication cost, so spread them across the shuffle partitions.
    min_salts_expr = f"if(bytes = 0, {get_shuffle_partitions(series)}, 1)"
    return group_sizes.selectExpr(
        "model_ids",
        f"greatest(ceil(count / {SERIES_PER_MODEL_COPY}), {min_salts_expr}) AS copies",
    )


def with_model_output(
    series: DataFrame,
    models: ModelSet,
    names: list[str],
    kept: list[str],
    output_col: str,
    kind: DataType,
    compute_output: Callable[[pa.RecordBatch, Forest], pa.Array],
) -> DataFrame:
    """Add one column with ``apply_models``. Only the input columns in ``kept`` are returned from the Python worker."""

    def kernel(batch: pa.RecordBatch, forest: Forest) -> pa.RecordBatch:
        return batch.select(kept).append_column(
            output_col, compute_output(batch, forest)
        )

    schema = StructType(
        [*(series.schema[column] for column in kept), StructField(output_col, kind)]
    )
    return apply_models(series, models, names, kernel, schema)


def compute_packed_scores(
    features: FeatureSet, models: ModelSet, dates: Column | None
) -> DataFrame:
    """Return one row per series with its ``days`` and a nested ``scores`` array, indexed by day and then by model."""
    vectorizer = features.vectorizer()

    def score_batch(series: pa.RecordBatch, forest: Forest) -> pa.Array:
        row_indices, days = explode_days(series)
        model_ids = series["model_ids"].take(row_indices)
        vectors = vectorizer.vectors(
            series, vectorizer.sales(series), row_indices, days
        )
        margins = forest.margins(
            vectors,
            np.repeat(np.arange(len(row_indices)), list_lengths(model_ids)),
            values(model_ids),
        )
        return to_list_array(
            to_list_array(np.exp(margins), list_lengths(model_ids)),
            list_lengths(series["days"]),
        )

    input_df = features.for_models(dates)
    output_type = ArrayType(ArrayType(DoubleType()))
    passthrough_cols = [
        name for name in input_df.columns if name not in features.vector_inputs
    ]
    return with_model_output(
        input_df,
        models,
        features.names,
        passthrough_cols,
        "scores",
        output_type,
        score_batch,
    )


def score(features: FeatureSet, models: ModelSet, dates: Column | None) -> DataFrame:
    """Return one row per series and ``date``, with day number ``d``, ``sales`` and the ``scores`` of its models."""
    packed_scores = compute_packed_scores(features, models, dates)
    passthrough_cols = [
        name for name in packed_scores.columns if name not in ("days", "scores")
    ]
    daily_scores = packed_scores.selectExpr(
        *passthrough_cols, "inline(arrays_zip(days, scores)) AS (d, scores)"
    )
    return daily_scores.selectExpr(
        "*",
        f"{features.timeline.date_sql('d')} AS date",
        f"{lagged_sales(features.timeline)} AS sales",
    )


def explode_model_scores(scored: DataFrame) -> DataFrame:
    """Explode the output of ``score`` into one row per model, adding ``model_id`` and ``score`` columns."""
    return scored.selectExpr(
        "*", "inline(arrays_zip(model_ids, scores)) AS (model_id, score)"
    )


def with_margins(features: FeatureSet, models: ModelSet) -> FeatureSet:
    """Add a ``margins`` array to each series, holding the log of the global model's score for every day."""
    scored = compute_packed_scores(_assign_global_model(features, models), models, None)
    margins = scored.selectExpr(
        "id", "transform(scores, of_day -> ln(of_day[0])) AS margins"
    )
    return features.with_series(
        checkpoint(
            repartition_by_keys(features.series, "id").join(
                disable_broadcast(margins), "id"
            )
        )
    )


def _assign_global_model(features: FeatureSet, models: ModelSet) -> FeatureSet:
    return features.with_columns(f"array({models.global_model.model_id}L) AS model_ids")


def compute_global_scores(
    features: FeatureSet, models: ModelSet, dates: Column | None, *kept: str
) -> DataFrame:
    """Return the global model's ``score`` and ``predicted`` units per series and day, plus the SQL in ``kept``."""
    scored = score(_assign_global_model(features, models), models, dates)
    return scored.selectExpr(
        *kept, "scores[0] AS score", f"{score_to_units('scores[0]')} AS predicted"
    )


def compute_ensemble_scores(
    features: FeatureSet, models: ModelSet, dates: Column, *kept: str
) -> DataFrame:
    """Return ``kept``, the segment model count (``members``), their mean ``local_score`` and the ``global_score``."""
    return score(
        features.with_series(models.route_all(features.series)), models, dates
    ).selectExpr(
        *kept,
        "size(scores) - 1 AS members",
        "scores[0] AS global_score",
        f"{local_score()} AS local_score",
    )


def compute_loss_by_round(
    features: FeatureSet, models: ModelSet, dates: Column, power: float
) -> DataFrame:
    """Compute each model's mean Tweedie ``loss`` per boosting round, on the labelled rows of its assigned series."""
    vectorizer = features.vectorizer()

    def kernel(series: pa.RecordBatch, forest: Forest) -> pa.RecordBatch:
        has_label, labels, vectors = vectorizer.labelled(series)
        model_ids = series["model_ids"].take(explode_days(series)[0][has_label])
        row_indices = np.repeat(np.arange(len(labels)), list_lengths(model_ids))
        model_indices = forest.positions(values(model_ids))
        losses = np.zeros(forest.tree_counts.sum())
        tree_offsets = forest.tree_counts.cumsum() - forest.tree_counts
        for pair_indices, leaves in forest.walk(vectors, row_indices, model_indices):
            margins = forest.base_scores[
                model_indices[pair_indices], None
            ] + forest.leaf_value[leaves].cumsum(axis=1)
            tree_indices = tree_offsets[model_indices[pair_indices], None] + np.arange(
                margins.shape[1]
            )
            np.add.at(
                losses,
                tree_indices.ravel(),
                tweedie_loss(
                    labels[row_indices[pair_indices], None], margins, power
                ).ravel(),
            )
        tree_to_model = np.repeat(np.arange(len(forest.model_ids)), forest.tree_counts)
        row_counts = np.bincount(model_indices, minlength=len(forest.model_ids))[
            tree_to_model
        ]
        rounds = (
            np.arange(len(tree_to_model)) - tree_offsets[tree_to_model] + 1
        ).astype(np.int32)
        partial_sums = {
            "model_id": forest.model_ids[tree_to_model],
            "round": rounds,
            "rows": row_counts,
            "loss": losses,
        }
        return pa.record_batch(partial_sums).filter(row_counts > 0)

    schema = "model_id bigint, round int, rows bigint, loss double"
    grouped_sums = apply_models(
        features.for_models(dates), models, features.names, kernel, schema
    ).groupBy("model_id", "round")
    return grouped_sums.agg(
        F.expr("sum(rows) AS row_count"), F.expr("sum(loss) / sum(rows) AS loss")
    )


def build_model_inputs(
    features: FeatureSet, models: ModelIndex, dates: Column
) -> DataFrame:
    """Return ``feature_values`` per series, date and assigned model, with counts of zero-filled null and absent ones."""
    row_values_expr = f"array({', '.join(f'double({quote_identifier(name)})' for name in features.columns)}) AS row_values"
    position_by_name = collection_literal(
        {name: position for position, name in enumerate(features.columns)},
        "map<string, int>",
    )
    positions = F.transform(
        "features", lambda name: F.try_element_at(position_by_name, name)
    )
    return (
        features.with_series(models.route_all(features.series))
        .table(dates, "model_ids")
        .selectExpr("id", "date", row_values_expr, "explode(model_ids) AS model_id")
        .join(
            models.models.select("model_id", positions.alias("positions")),
            "model_id",
            "left",
        )
        .selectExpr(
            "id",
            "model_id",
            "date",
            "transform(positions, at -> coalesce(get(row_values, at), 0D)) AS feature_values",
            "size(filter(positions, at -> at IS NOT NULL AND get(row_values, at) IS NULL)) AS null_count",
            "size(filter(positions, at -> at IS NULL)) AS absent_count",
        )
    )
