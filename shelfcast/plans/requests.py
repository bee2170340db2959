"""Jobs that validate and serve batches of forecast requests."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.concurrency import run_concurrently
from shelfcast.operators.dictionary import Dictionary, unpivot_labels
from shelfcast.operators.models import ModelSet
from shelfcast.operators.reports import REPORT_COLUMNS, build_responses_from_validated
from shelfcast.operators.requests import (
    REQUEST_LABELS,
    check_parsed,
    check_requests,
    describe_context,
    parse_distinct,
    selection_index,
)
from shelfcast.operators.series import pack_sales
from shelfcast.plans.common import (
    load_models_and_features,
    load_models_and_store,
    resolve_output_dir,
)
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.scratch import checkpoint, materialize
from shelfcast.sources.tables import Table
from shelfcast.stores.features import FeatureStore
from shelfcast.stores.selections import publish_selections


def validate_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Parse each request and encode its labels. Write rejected requests with their body and an error message."""
    validated_df = _load_validated_requests(Inputs(spark, data_dir), settings)
    rejected_df = validated_df.filter("status != 'ok'").select(
        "request_id", "received_at", "body", "status", "error"
    )
    Table(spark, f"{resolve_output_dir(spark, out_dir)}/rejected_requests").replace(
        rejected_df
    )
    return validated_df.drop("received_at", "body", "error")


def request_context(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each valid request's matching series count and their sales in the lookback window before its start."""
    inputs = Inputs(spark, data_dir)
    return describe_context(
        _load_validated_requests(inputs, settings),
        pack_sales(inputs.sales_wide),
        inputs.timeline,
        settings.forecast,
    )


def forecast_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build a report per request with recent sales, fitted values, the forecast, and its total, daily average and peak.

    Features are built and stored first, unless ``out_dir`` has compatible ones. Request bodies are parsed concurrently.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    (models, _), parsed_df = run_concurrently(
        spark,
        lambda: load_models_and_store(inputs, output_dir, settings),
        lambda: parse_distinct(inputs.read("forecast_requests")),
    )
    return _write_responses(parsed_df, models, output_dir, settings).select(
        "request_id", "status", *REPORT_COLUMNS
    )


def publish_selection_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish recent sales, fitted values and the max-horizon forecast per store for each category, department and item.

    Overwrites any existing table. A ``RequestHandler`` on ``out_dir`` can then serve individual requests from it.
    Labels below a row's ``level`` are ``*``, and shorter horizons are served from a prefix of the forecast.
    """
    models, features = load_models_and_features(Inputs(spark, data_dir), settings)
    return publish_selections(
        features, models, settings.forecast, resolve_output_dir(spark, out_dir)
    )


def serve_requests(
    requests: DataFrame,
    models: ModelSet,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Serve a DataFrame of requests from the feature store in ``output_dir``. Raises if no features are stored.

    Responses are written to the same directory as JSON Lines, each holding either a report or an error.
    """
    return _write_responses(parse_distinct(requests), models, output_dir, settings)


def _write_responses(
    parsed_df: DataFrame, models: ModelSet, output_dir: str, settings: Settings
) -> DataFrame:
    spark = parsed_df.sparkSession
    passthrough_cols = ("request_id", "received_at")
    store = FeatureStore(spark, output_dir)
    features = store.load()
    validated_df = check_parsed(
        parsed_df,
        passthrough_cols,
        store.selections(),
        features.dictionary,
        features.timeline,
        settings.forecast,
    )
    responses = build_responses_from_validated(
        checkpoint(validated_df), features, models, settings.forecast
    )
    return (
        Table(spark, f"{output_dir}/responses", file_format="json")
        .replace(responses)
        .read()
    )


def _load_validated_requests(inputs: Inputs, settings: Settings) -> DataFrame:
    dictionary = Dictionary.number(
        unpivot_labels(inputs.sales_wide, REQUEST_LABELS).distinct()
    )
    requests = inputs.read("forecast_requests")
    index = selection_index(inputs.sales_wide)
    return materialize(
        check_requests(requests, index, dictionary, inputs.timeline, settings.forecast)
    )
