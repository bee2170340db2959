"""Incrementally maintained tables derived from the stores' sales reports.

Each micro-batch is appended to the ledger. The job's table is then updated from only the weeks and series buckets
that have new reports. There is no watermark, because a correction may arrive months late and must still be applied.
"""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.history import lagged_sales
from shelfcast.functions.timeline import Timeline
from shelfcast.operators.features import compute_next_day_features
from shelfcast.operators.feed import upsert_reports
from shelfcast.operators.layout import cached, disable_broadcast, repartition_by_keys
from shelfcast.operators.panel import aggregate_daily_sales
from shelfcast.operators.series import pack_sales
from shelfcast.plans.common import resolve_output_dir
from shelfcast.plans.forecasts import build_daily_forecast
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import SEGMENT_KEY, SERIES_KEY
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import Table
from shelfcast.stores.ledger import (
    WEEK_PARTITION_EXPR,
    PendingChanges,
    Ledger,
    rebalance_for_write,
)
from shelfcast.stores.series import SeriesTable
from shelfcast.streaming.runner import run_file_stream

_SEGMENT_DAY_KEY = [*SEGMENT_KEY, "date"]


def stream_sales_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the latest sales value and version count for each reported series and day."""
    inputs = Inputs(spark, data_dir)
    job_dir = f"{resolve_output_dir(spark, out_dir)}/live_sales"
    ledger = Ledger(inputs, job_dir, settings.stream.buckets)
    table = Table(spark, f"{job_dir}/current", ledger.by_part)

    def apply_changes(changes: PendingChanges) -> None:
        table.replace_partitions(
            rebalance_for_write(changes.winners.drop(*SEGMENT_KEY), table),
            **changes.mark,
        )

    return _maintain_derived_table(inputs, job_dir, settings, table, apply_changes)


def stream_segment_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain daily sales totals per store and category as reports supersede exported or earlier values."""
    inputs = Inputs(spark, data_dir)
    job_dir = f"{resolve_output_dir(spark, out_dir)}/live_totals"
    table = Table(spark, f"{job_dir}/totals", WEEK_PARTITION_EXPR)
    with cached(repartition_by_keys(pack_sales(inputs.sales_wide), "id")) as series:
        daily_sales = aggregate_daily_sales(series, inputs.timeline, SEGMENT_KEY)
        baseline_df = materialize(
            daily_sales.selectExpr(*_SEGMENT_DAY_KEY, "0L AS reported_series", "units")
        )

        def apply_changes(changes: PendingChanges) -> None:
            histories = changes.concerned(series.select("id", "history"))
            deltas = (
                changes.corrections.join(disable_broadcast(histories), "id")
                .groupBy(_SEGMENT_DAY_KEY)
                .agg(
                    F.expr("count_if(replaced IS NULL) AS reported_series"),
                    F.expr(
                        f"sum(sales - coalesce(replaced, {lagged_sales(inputs.timeline)}, 0)) AS units"
                    ),
                )
            )
            _upsert_running_totals(table, changes, deltas, baseline_df)

        return _maintain_derived_table(inputs, job_dir, settings, table, apply_changes)


def stream_next_step_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain each series' lag and rolling features for the day after the latest date reported by any store.

    Stored rows hold only the sales within the lookback window. Unless the latest date advances, a batch writes only
    the series it has reports for.
    """
    inputs = Inputs(spark, data_dir)
    job_dir = f"{resolve_output_dir(spark, out_dir)}/live_features"
    table = SeriesTable(spark, f"{job_dir}/features")
    lookback = settings.features.lookback
    lineage = {
        "source": inputs.fingerprint("sales_wide"),
        "settings": repr(settings.features),
    }

    def with_features(series: DataFrame, timeline: Timeline) -> DataFrame:
        return compute_next_day_features(
            series, timeline.tail(lookback), settings.features, "history"
        )

    def overwrite_features(
        series: DataFrame, timeline: Timeline, **progress: int
    ) -> None:
        table.replace(
            with_features(series, timeline),
            last_date=timeline.last_date.isoformat(),
            **lineage,
            **progress,
        )

    def apply_changes(changes: PendingChanges) -> None:
        old_timeline = inputs.timeline.until(
            dt.date.fromisoformat(table.properties()["last_date"])
        )
        new_timeline = old_timeline.until(changes.last_date)
        series = table.read().select("id", "history")
        lookback_windows = old_timeline.tail(lookback), new_timeline.tail(lookback)
        if new_timeline == old_timeline:
            updated_df = upsert_reports(
                changes.concerned(series), changes.revisions, *lookback_windows
            )
            table.revise(with_features(updated_df, new_timeline), **changes.mark)
        else:
            overwrite_features(
                upsert_reports(series, changes.revisions, *lookback_windows),
                new_timeline,
                **changes.mark,
            )

    if not table.has(**lineage):
        overwrite_features(
            pack_sales(inputs.sales_wide, max(inputs.days - lookback, 0) + 1),
            inputs.timeline,
        )
    return _maintain_derived_table(
        inputs, job_dir, settings, table, apply_changes
    ).drop("history")


def stream_forecast_error(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track the stored forecast's error per store, category and day. A missing report counts as zero sales.

    Errors are initialized from a zero-sales baseline. Each report then applies a delta for its own series, so
    series without a report do not need to be read again.
    """
    inputs = Inputs(spark, data_dir)
    job_dir = f"{resolve_output_dir(spark, out_dir)}/live_errors"
    ledger = Ledger(inputs, job_dir, settings.stream.buckets)
    table = Table(spark, f"{job_dir}/errors", WEEK_PARTITION_EXPR)
    forecast_table = Table(spark, f"{job_dir}/forecast", ledger.by_part)
    if not forecast_table.has(buckets=ledger.buckets):
        forecast_df = build_daily_forecast(inputs, settings, "id", *SEGMENT_KEY).select(
            "id", *_SEGMENT_DAY_KEY, "units"
        )
        forecast_table.replace(
            rebalance_for_write(forecast_df, forecast_table), buckets=ledger.buckets
        )

    def squared_error_sql(actual: str) -> str:
        # Sum as decimals so that a mistyped value leaves no rounding error once it is corrected.
        return f"cast((bigint({actual}) - units) * (bigint({actual}) - units) AS decimal(38, 0))"

    def sum_by_segment_day(df: DataFrame, **metrics: str) -> DataFrame:
        return df.groupBy(_SEGMENT_DAY_KEY).agg(
            *(F.expr(f"sum({sql}) AS {name}") for name, sql in metrics.items())
        )

    baseline_df = materialize(
        sum_by_segment_day(
            forecast_table.read(),
            reported_series="0",
            actual_units="0",
            forecast_units="units",
            abs_error="units",
            squared_error=squared_error_sql("0"),
        )
    )

    def apply_changes(changes: PendingChanges) -> None:
        joined_df = changes.corrections.join(
            forecast_table.read(changes.parts).drop(*SEGMENT_KEY), ["id", "date"]
        )
        deltas = sum_by_segment_day(
            joined_df.withColumn("counted", F.zeroifnull("replaced")),
            reported_series="int(replaced IS NULL)",
            actual_units="sales - counted",
            forecast_units="0",
            abs_error="abs(sales - units) - abs(counted - units)",
            squared_error=f"{squared_error_sql('sales')} - {squared_error_sql('counted')}",
        )
        _upsert_running_totals(table, changes, deltas, baseline_df)

    errors = _maintain_derived_table(inputs, job_dir, settings, table, apply_changes)
    return errors.withColumn("squared_error", F.col("squared_error").cast("double"))


def _upsert_running_totals(
    table: Table, changes: PendingChanges, deltas: DataFrame, baseline_df: DataFrame
) -> None:
    """Add ``deltas`` to the running totals per segment and day. New rows are initialized from ``baseline_df``."""
    metric_columns = [name for name in deltas.columns if name not in _SEGMENT_DAY_KEY]

    def pack_metrics(df: DataFrame, name: str) -> DataFrame:
        return df.select(*_SEGMENT_DAY_KEY, F.struct(*metric_columns).alias(name))

    existing_df = table.read(changes.weeks) if table.version() else baseline_df.limit(0)
    joined_df = pack_metrics(deltas, "delta").join(
        pack_metrics(existing_df, "so_far"), _SEGMENT_DAY_KEY, "full"
    )
    totals_df = joined_df.join(
        pack_metrics(baseline_df, "at_first"), _SEGMENT_DAY_KEY, "left"
    ).selectExpr(
        *_SEGMENT_DAY_KEY,
        *(
            f"coalesce(so_far.{name}, at_first.{name}, 0) + coalesce(delta.{name}, 0) AS {name}"
            for name in metric_columns
        ),
    )
    table.replace_partitions(rebalance_for_write(totals_df, table), **changes.mark)


def _maintain_derived_table(
    inputs: Inputs,
    job_dir: str,
    settings: Settings,
    table: Table,
    apply_changes: Callable[[PendingChanges], None],
) -> DataFrame:
    """Consume the feed, call ``apply_changes`` whenever ``table`` is stale, and return it when the stream ends."""
    ledger = Ledger(inputs, job_dir, settings.stream.buckets)
    known_series = inputs.sales_wide.select("id", "cat_id", *SERIES_KEY)

    def process_batch(batch_df: DataFrame) -> None:
        ledger.add(batch_df, known_series, inputs.timeline)
        changes = ledger.changes_for(table)
        if changes.weeks or not table.version():
            apply_changes(changes)

    with cached(known_series):
        run_file_stream(inputs, "sales_feed", job_dir, settings.stream, process_batch)
    return table.read()
