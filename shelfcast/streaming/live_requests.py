"""Streaming job that responds to forecast requests."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.reports import build_responses
from shelfcast.plans.common import load_models_and_store, resolve_output_dir
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.tables import Table
from shelfcast.streaming.runner import run_file_stream


def stream_forecast_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write one JSON response per request, deduplicating redeliveries. Models and features are loaded at startup."""
    inputs = Inputs(spark, data_dir)
    base_dir = resolve_output_dir(spark, out_dir)
    models, store = load_models_and_store(inputs, base_dir, settings)
    index, features = store.selections(), store.load()
    # A redelivered request keeps its received_at, so deduplication only needs to check that month's partition.
    responses = Table(
        spark,
        f"{base_dir}/live_requests/responses",
        "trunc(date(received_at), 'month')",
        "json",
    )

    def process_batch(batch_df: DataFrame) -> None:
        new_requests = responses.unseen(batch_df.distinct(), "request_id")
        responses.append(
            build_responses(new_requests, index, features, models, settings.forecast)
        )

    run_file_stream(
        inputs,
        "forecast_requests",
        f"{base_dir}/live_requests",
        settings.stream,
        process_batch,
    )
    return responses.read().select(
        "request_id",
        "status",
        "start_date",
        "horizon",
        "forecast",
        "total",
        "daily_avg",
        "peak",
        "peak_date",
    )
