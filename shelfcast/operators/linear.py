"""Linear Tweedie model, fitted on packed series. Scoring and forecasting use native Spark SQL expressions."""

from collections.abc import Iterator, Mapping
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import DATE_FEATURES
from shelfcast.functions.history import trailing_window
from shelfcast.kernels.linear import (
    MAX_MARGIN,
    SMALL_LABEL,
    LinearModel,
    linear_margins,
    ridge,
    squashed,
    weighted_gram_matrix,
    irls_targets_and_weights,
)
from shelfcast.kernels.vectors import FeatureVectorizer, slice_batches
from shelfcast.operators.features import FeatureSet, is_continuous, sales_feature_exprs
from shelfcast.operators.layout import add_codegen_barrier
from shelfcast.settings import ForecastSettings
from shelfcast.sources.schemas import quote_identifier
from shelfcast.sources.scratch import checkpoint
from shelfcast.sources.tables import Table

# Fitting stops after MAX_ITERATIONS, or once every coefficient and the intercept change by less than TOLERANCE.
MAX_ITERATIONS = 25
TOLERANCE = 1e-6

# Maximum number of (series, day) pairs unpacked per batch: about 15 MB.
_MAX_PAIRS_PER_BATCH = 50_000


def fit_linear(
    features: FeatureSet, dates: Column, power: float, l2_penalty: float = 0.01
) -> LinearModel:
    """Fit the model to the known sales on ``dates``. ``l2_penalty`` stabilizes the fit for collinear features.

    Uses iteratively reweighted least squares (IRLS), like MLlib's generalized linear regression. However, each
    iteration unpacks the series within its tasks and accumulates one small Gram matrix, so the feature vectors for
    each series and day are never materialized or shuffled.
    """
    vectorizer = features.vectorizer()
    series_df = checkpoint(features.for_models(dates))
    model = None
    log_scaled = list(map(is_continuous, features.names))
    for iteration in range(MAX_ITERATIONS + 1):
        gram, mins, maxs = _compute_normal_equations(
            series_df, vectorizer, model, power
        )
        weights, intercept = ridge(
            gram, mins < maxs, l2_penalty, standardized=not iteration
        )
        intercept -= float(weights @ model.lowest) if model else 0
        max_delta = (
            np.abs([*(weights - model.coefficients), intercept - model.intercept]).max()
            if model
            else np.inf
        )
        model = LinearModel(
            features.names,
            log_scaled,
            weights.tolist(),
            intercept,
            mins.tolist(),
            maxs.tolist(),
        )
        if max_delta < TOLERANCE:
            break
    return model


def _compute_normal_equations(
    series_df: DataFrame,
    vectorizer: FeatureVectorizer,
    model: LinearModel | None,
    power: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the weighted Gram matrix that ``ridge`` uses to update ``model``, and each term's minimum and maximum.

    Terms are shifted by the model's minimums. Otherwise the sums would lose precision for large, nearly constant
    values such as the year.
    """
    n_terms = len(vectorizer.names)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_terms + 2, n_terms + 2))
        extrema = np.full((n_terms, 2), -np.inf)
        for sales, terms in (
            vectorizer.grid(batch, squashed)
            for batch in slice_batches(batches, _MAX_PAIRS_PER_BATCH)
        ):
            if not (has_label := sales >= 0).any():
                continue
            margins = None
            if model:
                margins = linear_margins(model, terms)
                terms = [
                    term - offset if offset else term
                    for term, offset in zip(terms, model.lowest)
                ]
            else:
                labeled_terms = (
                    np.broadcast_to(term, has_label.shape)[has_label] for term in terms
                )
                extrema = np.maximum(
                    extrema, [(-values.min(), values.max()) for values in labeled_terms]
                )
            target, weights = irls_targets_and_weights(sales, margins, power)
            gram += weighted_gram_matrix([np.ones((1, 1)), *terms, target], weights)
        flat_stats = np.append(gram, extrema)
        yield pa.record_batch(
            {"place": np.arange(len(flat_stats)), "figure": flat_stats}
        )

    by_index = series_df.mapInArrow(
        aggregate_partition, "place bigint, figure double"
    ).groupBy("place")
    stats = (
        by_index.agg(F.sum("figure").alias("sum"), F.max("figure").alias("max"))
        .toArrow()
        .sort_by("place")
    )
    if not len(stats) or not stats["sum"][0].as_py():
        raise ValueError("there are no known sales on the training days")
    gram = stats["sum"].to_numpy()[: -2 * n_terms]
    extrema = stats["max"].to_numpy()[-2 * n_terms :]
    mins, maxs = (
        (model.lowest, model.highest) if model else (-extrema[::2], extrema[1::2])
    )
    return gram.reshape(n_terms + 2, -1), np.array(mins), np.array(maxs)


def score_linear(
    features: FeatureSet, model: LinearModel, dates: Column | None = None
) -> DataFrame:
    """Score each series on the ``dates`` array, or on all days by default.

    Returns ``id``, ``date``, day number ``d``, ``sales`` and ``score``.
    """
    terms = _margin_term_exprs(
        model, {name: quote_identifier(name) for name in features.columns}
    )
    return features.table(dates).selectExpr(
        "id", "date", "d", "sales", f"{_score_expr(terms)} AS score"
    )


def forecast_linear(
    features: FeatureSet, model: LinearModel, settings: ForecastSettings
) -> DataFrame:
    """Forecast from the end of the history, returning ``id``, origin ``d`` and the ``forecast`` array per series.

    This is the linear counterpart of ``forecast_series``. Terms that are constant over the horizon are summed once at
    the origin. A single ``aggregate`` over the future dates then appends each day's forecast to the recent history.
    Its lambda variables are named ``history`` and ``date`` so that the feature table's SQL expressions can be reused
    for the time-varying features.
    """
    timeline = features.timeline
    lookback = features.settings.lookback
    dynamic_exprs = DATE_FEATURES | sales_feature_exprs(
        timeline.tail(lookback), features.settings
    )
    feature_exprs = {name: quote_identifier(name) for name in features.columns} | {
        name: f"x[{i}]" for i, name in enumerate(dynamic_exprs)
    }
    terms = _margin_term_exprs(model, feature_exprs)
    static_margin = " + ".join(
        term for name, term in terms.items() if name not in dynamic_exprs
    )
    score = _score_expr(
        {"held": "held"}
        | {name: term for name, term in terms.items() if name in dynamic_exprs}
    )
    capped_units = f"least(expm1({score}), double('{settings.cap}'))"
    horizon = settings.horizon
    next_units = f"transform(array(array({', '.join(dynamic_exprs.values())})), x -> {capped_units})"
    initial_history = (
        f"cast({trailing_window('history', timeline.days, lookback)} AS array<double>)"
    )
    extended_history = f"aggregate(sequence(date + 1, date + {horizon}), {initial_history}, (history, date) -> history || {next_units})"
    origins_df = features.table(timeline.last_dates(1), "history").selectExpr(
        "*", f"{static_margin} AS held"
    )
    return add_codegen_barrier(origins_df).selectExpr(
        "id", "d", f"slice({extended_history}, -{horizon}, {horizon}) AS forecast"
    )


def _margin_term_exprs(
    model: LinearModel, feature_exprs: Mapping[str, str]
) -> dict[str, str]:
    """Build SQL for the margin terms of the intercept and each feature. Null or missing feature values default to 0."""
    terms = {"": f"{model.intercept!r}D"}
    for i, name in enumerate(model.features):
        value = f"coalesce(double({feature_exprs.get(name, 'NULL')}), 0D)"
        if model.logarithmic[i]:
            value = f"sign({value}) * log1p(log1p(abs({value})) / {SMALL_LABEL}D)"
        clipped = (
            f"least(greatest({value}, {model.lowest[i]!r}D), {model.highest[i]!r}D)"
        )
        terms[name] = f"{model.coefficients[i]!r}D * {clipped}"
    return terms


def _score_expr(terms: Mapping[str, str]) -> str:
    return f"exp(least(greatest({' + '.join(terms.values())}, {-MAX_MARGIN}), {MAX_MARGIN}))"


def save_linear(model: LinearModel, table: Table) -> None:
    """Overwrite ``table`` with a single row containing the model and its ordered feature names."""
    table.replace(table.spark.createDataFrame(pa.Table.from_pylist([asdict(model)])))


def load_linear(table: Table) -> LinearModel:
    """Load a model written by ``save_linear``."""
    return LinearModel(**table.read().first().asDict())
