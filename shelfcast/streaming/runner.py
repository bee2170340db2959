"""Runs a handler on each micro-batch of an input table."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfcast.settings import StreamSettings
from shelfcast.sources.inputs import Inputs


def run_file_stream(
    inputs: Inputs,
    table_name: str,
    job_dir: str,
    settings: StreamSettings,
    handler: Callable[[DataFrame], None],
) -> None:
    """Stream the files of ``table_name`` to ``handler``, resuming from the checkpoint under ``job_dir``.

    Spark replays the last batch after a restart, so ``handler`` must be idempotent. It is called at least once,
    with an empty DataFrame if necessary, so that its output tables exist afterwards.
    """
    source = inputs.stream(table_name, settings.files_per_batch)
    batch_processed = threading.Event()

    def on_batch(batch_df: DataFrame, _batch_id: int) -> None:
        handler(batch_df)
        batch_processed.set()

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    query = (
        source.writeStream.foreachBatch(on_batch)
        .trigger(**trigger)
        .start(checkpointLocation=f"{job_dir}/offsets")
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not batch_processed.is_set():
        handler(inputs.spark.createDataFrame([], source.schema))
