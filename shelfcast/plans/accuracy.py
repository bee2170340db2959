"""Jobs that evaluate the per-series accuracy of the released models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.history import (
    between,
    trailing_window,
    non_null_count,
    lagged_sales,
)
from shelfcast.functions.literals import collection_literal
from shelfcast.functions.scores import blend, score_to_units
from shelfcast.operators.accuracy import (
    attach_actuals,
    overall_error,
    series_baseline,
    series_errors,
    wrmsse,
)
from shelfcast.operators.forecast import (
    explode_forecasts,
    forecast_series,
    get_backtest_origins,
)
from shelfcast.operators.scoring import compute_ensemble_scores, score
from shelfcast.operators.splits import split_name_expr
from shelfcast.plans.common import load_series, load_models_and_features
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import SEGMENT_KEY
from shelfcast.sources.scratch import checkpoint


def series_scale(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each series' RMSSE scale: the mean square of its non-zero daily changes in the training period."""
    inputs = Inputs(spark, data_dir)
    return series_baseline(
        load_series(inputs), settings.split.train_end(inputs.days), settings.split
    ).drop("units")


def series_weights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Weight each scorable series by its share of units sold in the last training days, or equally if none sold."""
    inputs = Inputs(spark, data_dir)
    split = settings.split
    scored_days_expr = f"{non_null_count(trailing_window('history', inputs.days, split.valid_days))} AS days"
    baseline = series_baseline(
        load_series(inputs), split.train_end(inputs.days), split, scored_days_expr
    )
    scorable = checkpoint(
        baseline.filter("days > 0 AND known_days >= 2").select("id", "units")
    )
    total_units, series_count = scorable.agg(F.sum("units"), F.count("*")).first()
    return scorable.withColumn(
        "weight",
        (
            F.col("units") / total_units
            if total_units
            else F.lit(1 / max(series_count, 1))
        ),
    )


def wrmsse_score(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    predictions: DataFrame | None = None,
) -> DataFrame:
    """Compute the WRMSSE of ``predictions``, which must have ``id``, ``predicted``, and ``date`` or day number ``d``.

    Only the last validation period is scored. Defaults to a naive forecast that repeats the previous period's sales.
    """
    inputs = Inputs(spark, data_dir)
    split = settings.split
    series = load_series(inputs)
    if predictions is None:
        validation_days = series.selectExpr(
            "*",
            f"explode(sequence({split.valid1_end(inputs.days)}, {inputs.days - 1})) AS at",
        )
        eval_df = validation_days.selectExpr(
            "id",
            "history[at] AS sales",
            f"get(history, at - {split.valid_days}) AS predicted",
        )
    else:
        day_expr = (
            "d" if "d" in predictions.columns else f"{inputs.timeline.day_sql()} AS d"
        )
        daily_predictions = predictions.selectExpr("id", day_expr, "predicted")
        eval_df = attach_actuals(
            daily_predictions.filter(
                F.col("d").between(split.valid1_end(inputs.days) + 1, inputs.days)
            ),
            series,
        )
    return wrmsse(eval_df, series, split.train_end(inputs.days), split)


def series_rmsse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the RMSSE of the blended models for each scorable series."""
    scores, baseline = _load_validation_data(Inputs(spark, data_dir), settings)
    errors = series_errors(
        scores.withColumn("predicted", F.expr(blend(settings.forecast.local_weight))),
        baseline,
    )
    return errors.filter("rmsse IS NOT NULL").select(
        "id", "days", "mse", "scale", "rmsse"
    )


def evaluate_saved_models(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the blend's WRMSSE and prediction range. Lags use actual sales, so this is one-step-ahead accuracy."""
    scores, baseline = _load_validation_data(Inputs(spark, data_dir), settings)
    errors = series_errors(
        scores.withColumn("predicted", F.expr(blend(settings.forecast.local_weight))),
        baseline,
    )
    return overall_error(errors).select(
        "wrmsse",
        "mean_rmsse",
        "scored",
        "skipped",
        "min_predicted",
        "max_predicted",
        "mean_predicted",
    )


def compare_models(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the blend with the global model, the segment models and a naive previous-period forecast."""
    scores, baseline = _load_validation_data(Inputs(spark, data_dir), settings)
    method_exprs = {
        "naive": "double(earlier)",
        "global": blend(0),
        "segment": blend(1),
        "blend": blend(settings.forecast.local_weight),
    }
    errors = series_errors(_unpivot_methods(scores, method_exprs), baseline, ["method"])
    return overall_error(errors, ["method"]).select(
        "method", "wrmsse", "mean_rmsse", "scored", "rmse"
    )


def blend_weight_search(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    percents: Sequence[int] = range(0, 101, 10),
) -> DataFrame:
    """Grid-search the segment models' blend weight, returning the WRMSSE per weight and validation period."""
    inputs = Inputs(spark, data_dir)
    group_keys = ["split", "local_percent"]
    scores, baseline = _load_validation_data(inputs, settings, periods=2)
    candidates = scores.selectExpr(
        "*",
        f"{split_name_expr(inputs.days, settings.split)} AS split",
        f"explode(array({', '.join(map(str, percents))})) AS local_percent",
    )
    errors = series_errors(
        candidates.withColumn("predicted", F.expr(blend("local_percent / 100"))),
        baseline,
        group_keys,
    )
    return overall_error(errors, group_keys).select(*group_keys, "wrmsse", "scored")


def segment_accuracy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute blended and global WRMSSE per store and category, with actual and predicted units to show bias."""
    scores, baseline = _load_validation_data(Inputs(spark, data_dir), settings)
    method_exprs = {"blend": blend(settings.forecast.local_weight), "global": blend(0)}
    errors = overall_error(
        series_errors(_unpivot_methods(scores, method_exprs), baseline, ["method"]),
        [*SEGMENT_KEY, "method"],
    )
    return errors.groupBy(SEGMENT_KEY).agg(
        _metric_for_method("blend", "scored"),
        _metric_for_method("blend", "wrmsse").alias("blend_wrmsse"),
        _metric_for_method("global", "wrmsse").alias("global_wrmsse"),
        _metric_for_method("blend", "actual_units"),
        _metric_for_method("blend", "predicted_units"),
    )


def rolling_origin_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, origins: int = 3
) -> DataFrame:
    """Measure full-horizon accuracy by forecasting from several past origins and scoring against actual sales."""
    inputs = Inputs(spark, data_dir)
    horizon = settings.forecast.horizon
    models, features = load_models_and_features(inputs, settings)
    timeline = features.timeline
    origin_days = get_backtest_origins(timeline, horizon, origins)
    origin_dates = timeline.dates_of(origin_days)
    sales_window_expr = f"transform(sequence(d - {horizon}, d + {horizon - 1}), at -> get(history, at)) AS around"
    forecast_steps = explode_forecasts(
        forecast_series(
            features,
            models,
            settings.forecast,
            "id",
            sales_window_expr,
            origins=origin_dates,
        ),
        features,
    )
    eval_df = forecast_steps.withColumn(
        "sales", F.expr(f"around[{horizon - 1} + step]")
    )
    baseline = series_baseline(
        features.series.withColumn(
            "d", F.explode(collection_literal(origin_days, "array<int>"))
        ),
        "d",
        settings.split,
        "d",
    )
    group_keys = ["d", "method"]
    errors = series_errors(
        _unpivot_methods(
            eval_df, {"model": "forecast", "naive": "double(around[step - 1])"}
        ),
        baseline,
        group_keys,
    )
    return (
        overall_error(errors, group_keys)
        .groupBy(F.expr(f"{timeline.date_sql('d')} AS origin"))
        .agg(
            *(
                _metric_for_method("model", metric)
                for metric in ("wrmsse", "mean_rmsse", "scored", "skipped")
            ),
            _metric_for_method("naive", "wrmsse").alias("naive_wrmsse"),
        )
    )


def error_by_step(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare recursive and one-step-ahead RMSE per category and forecast step, to show how errors accumulate."""
    inputs = Inputs(spark, data_dir)
    horizon = settings.forecast.horizon
    models, features = load_models_and_features(inputs, settings)
    origin = features.timeline.days - horizon
    actuals_expr = f"{between('history', origin + 1, origin + horizon)} AS actual"
    forecasts = forecast_series(
        features,
        models,
        settings.forecast,
        "cat_id",
        actuals_expr,
        origins=features.timeline.dates(origin, origin),
    )
    forecast_steps = explode_forecasts(forecasts, features).selectExpr(
        "*", "actual[step - 1] AS sales"
    )
    recursive_errors = forecast_steps.groupBy("cat_id", "step").agg(
        F.count("sales").alias("cells"),
        F.avg("sales").alias("actual_mean"),
        F.expr("avg(nvl2(sales, forecast, NULL)) AS forecast_mean"),
        F.expr("sqrt(avg(pow(sales - forecast, 2))) AS recursive_rmse"),
    )
    routed_features = features.with_series(models.route(features.series)).with_columns(
        "array(model_id) AS model_ids"
    )
    grouped_scores = score(
        routed_features, models, features.timeline.last_dates(horizon)
    ).groupBy("cat_id", F.expr(f"d - {origin} AS step"))
    capped_units_expr = (
        f"least({score_to_units('scores[0]')}, double({settings.forecast.cap}))"
    )
    one_step_errors = grouped_scores.agg(
        F.expr(f"sqrt(avg(pow(sales - {capped_units_expr}, 2))) AS one_day_rmse")
    )
    return recursive_errors.join(one_step_errors, ["cat_id", "step"])


def _load_validation_data(
    inputs: Inputs, settings: Settings, periods: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Return the model scores for the last ``periods`` validation periods, and the per-series baselines."""
    models, features = load_models_and_features(inputs, settings)
    timeline = features.timeline
    split = settings.split
    naive_forecast_expr = f"{lagged_sales(timeline, split.valid_days)} AS earlier"
    scores = compute_ensemble_scores(
        features,
        models,
        timeline.last_dates(periods * split.valid_days),
        "id",
        "d",
        "sales",
        naive_forecast_expr,
    )
    return scores, series_baseline(
        features.series, split.train_end(timeline.days), split, *SEGMENT_KEY
    )


def _unpivot_methods(df: DataFrame, method_exprs: dict[str, str]) -> DataFrame:
    stack_args = ", ".join(f"'{name}', {sql}" for name, sql in method_exprs.items())
    return df.selectExpr(
        "*", f"stack({len(method_exprs)}, {stack_args}) AS (method, predicted)"
    )


def _metric_for_method(method: str, metric: str) -> Column:
    return F.expr(f"max({metric}) FILTER (WHERE method = '{method}')").alias(metric)
