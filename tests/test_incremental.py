"""Tests that incremental results match a single clean run despite batching, duplicate deliveries and restarts."""

from pathlib import Path

import pytest

from shelfcast.plans import feed_sql, forecasts
from shelfcast.settings import Settings, StreamSettings
from shelfcast.sources.tables import Table
from shelfcast.streaming import live_requests, live_sales, results_sql
from tests import shop
from tests.compare import assert_tables_equal, run_sql
from tests.faults import stopped_before_commit

ONE_FILE_PER_BATCH_SETTINGS = Settings(stream=StreamSettings(files_per_batch=1))

# The latest reports arrive first, the second batch adds later dates, and some reports appear in both batches.
FIRST_BATCH = [
    row
    for row in shop.reports()
    if row[1].hour == 14
    and row[4] <= shop.day_to_date(shop.NUM_DAYS + 1)
    or row[5] is None
]
SECOND_BATCH = [row for row in shop.reports() if row not in FIRST_BATCH[::2]]


def read_quarantined_reports(spark, job_dir):
    return sorted(
        (row.report_id, row.fault)
        for row in Table(spark, f"{job_dir}/quarantine").read().collect()
    )


def query_invalid_reports(input_dir):
    sql = f"SELECT report_id, status FROM ({feed_sql.REPORT_STATUS}) WHERE status NOT IN ('current', 'superseded')"
    return sorted(tuple(row.values()) for row in run_sql(input_dir, sql).to_pylist())


@pytest.mark.parametrize("job", [forecasts.history_with_forecast])
def test_rerun_is_idempotent(spark, shop_dir, tmp_path, job):
    assert_tables_equal(job(spark, shop_dir, tmp_path), job(spark, shop_dir, tmp_path))


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            live_sales.stream_sales_upsert,
            "live_sales/current",
            results_sql.LATEST_REPORTED_SALES,
        ),
        (
            live_sales.stream_segment_totals,
            "live_totals/totals",
            results_sql.SEGMENT_TOTALS,
        ),
        (
            live_sales.stream_next_step_features,
            "live_features/features",
            results_sql.LIVE_FEATURES,
        ),
        (
            live_sales.stream_forecast_error,
            "live_errors/errors",
            results_sql.FORECAST_ERRORS,
        ),
    ],
    ids=["figures", "totals", "features", "errors"],
)
def test_streams_recover_from_failure_between_ledger_and_table_commits(
    spark, tmp_path, job, table, sql
):
    input_dir = shop.write(tmp_path / "in", sales_feed=None)
    output_dir = tmp_path / "out"
    for batch in (FIRST_BATCH, SECOND_BATCH):
        shop.append_input_file(input_dir, "sales_feed", batch)
    with stopped_before_commit(table, after=1):
        job(spark, input_dir, output_dir, ONE_FILE_PER_BATCH_SETTINGS)
    assert_tables_equal(
        job(spark, input_dir, output_dir, ONE_FILE_PER_BATCH_SETTINGS),
        run_sql(input_dir, sql),
    )
    assert read_quarantined_reports(
        spark, output_dir / Path(table).parent
    ) == query_invalid_reports(input_dir)


def test_late_report_rewrites_only_its_week_and_bucket_partition(spark, tmp_path):
    input_dir = shop.write(tmp_path / "in", sales_feed=None)
    output_dir = tmp_path / "out"
    reported_at = shop.reports()[0][1]
    date = shop.day_to_date(shop.NUM_DAYS + 1)
    keys = (
        spark.read.parquet(f"{input_dir}/sales_wide.parquet")
        .select("store_id", "item_id")
        .collect()
    )
    shop.append_input_file(
        input_dir,
        "sales_feed",
        [(report_id, reported_at, *key, date, 1) for report_id, key in enumerate(keys)],
    )
    live_sales.stream_sales_upsert(
        spark, input_dir, output_dir, Settings(stream=StreamSettings(buckets=4))
    )

    shop.append_input_file(
        input_dir, "sales_feed", [(len(keys), reported_at, *keys[0], date, 7)]
    )
    assert_tables_equal(
        live_sales.stream_sales_upsert(spark, input_dir, output_dir),
        run_sql(input_dir, results_sql.LATEST_REPORTED_SALES),
    )
    current_table = Table(spark, f"{output_dir}/live_sales/current")
    (rewritten_partition,) = current_table.changed_since(1)
    assert len(current_table.partitions()) > 1 and current_table.read(
        [rewritten_partition]
    ).count() < len(keys)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (live_sales.stream_segment_totals, results_sql.SEGMENT_TOTALS),
        (live_sales.stream_forecast_error, results_sql.FORECAST_ERRORS),
    ],
    ids=["totals", "errors"],
)
def test_streaming_aggregates_preserve_other_buckets_and_retract_superseded_values(
    spark, tmp_path, job, sql
):
    input_dir = shop.write(tmp_path / "in", sales_feed=None)
    reported_at = shop.reports()[0][1]
    series_keys = (
        spark.read.parquet(f"{input_dir}/sales_wide.parquet")
        .select("store_id", "item_id")
        .collect()
    )
    daily_keys = [
        (*key, shop.day_to_date(shop.NUM_DAYS + offset))
        for key in series_keys
        for offset in (0, 1)
    ]
    sales = [2**31 - 1] * 2 + [3] * (len(daily_keys) - 2)
    shop.append_input_file(
        input_dir,
        "sales_feed",
        [(10 + i, reported_at, *key, sales[i]) for i, key in enumerate(daily_keys)],
    )
    corrections = [(9000 + i, reported_at, *daily_keys[i], 2) for i in (0, 1)]
    stale_report = (1, reported_at, *daily_keys[3], 99)
    shop.append_input_file(input_dir, "sales_feed", [*corrections, stale_report])
    settings = Settings(stream=StreamSettings(files_per_batch=1, buckets=4))
    assert_tables_equal(
        job(spark, input_dir, tmp_path / "out", settings), run_sql(input_dir, sql)
    )


def test_streamed_requests_are_answered_exactly_once(spark, tmp_path):
    input_dir = shop.write(tmp_path / "in", forecast_requests=None)
    output_dir = tmp_path / "out"
    for batch in (shop.make_requests()[5:20], shop.make_requests()):
        shop.append_input_file(input_dir, "forecast_requests", batch)
    with stopped_before_commit("responses", after=1):
        live_requests.stream_forecast_reports(
            spark, input_dir, output_dir, ONE_FILE_PER_BATCH_SETTINGS
        )
    responses_df = live_requests.stream_forecast_reports(
        spark, input_dir, output_dir, ONE_FILE_PER_BATCH_SETTINGS
    )
    assert_tables_equal(responses_df, run_sql(input_dir, results_sql.LIVE_RESPONSES))
