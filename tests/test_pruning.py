"""Tests that jobs prune their scans and avoid unnecessary rewrites."""

import re
from functools import partial

import pytest
from shelfcast.plans import accuracy, features, hierarchy, panel
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.scratch import checkpoint
from shelfcast.sources.tables import Table
from tests import shop
from tests.compare import get_physical_plan


def get_pushed_filters(df, table):
    scans = [
        line
        for line in get_physical_plan(df).splitlines()
        if "FileScan" in line and table in line
    ]
    assert scans
    return [re.search(r"PushedFilters: (.*), ReadSchema", scan)[1] for scan in scans]


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize(
    ("job", "most_weeks"),
    [
        (features.horizon_frame, 5),
        (hierarchy.hierarchy_weights, 5),
        (panel.recent_segment_history, 19),
    ],
)
def test_week_filter_is_pushed_down_to_price_scan(spark, data_root, job, most_weeks):
    inputs = Inputs(spark, data_root / "sf0.001")
    for filters in get_pushed_filters(job(spark, inputs.folder), "sell_prices"):
        first_week = max(
            map(int, re.findall(r"GreaterThanOrEqual\(wm_yr_wk,(\d+)", filters))
        )
        last_week = min(
            map(int, re.findall(r"LessThanOrEqual\(wm_yr_wk,(\d+)", filters))
        )
        assert (
            0
            < sum(first_week <= week <= last_week for week in inputs.timeline.weeks)
            <= most_weeks
        )


def test_read_segment_features_prunes_other_segments(spark, shop_dir, tmp_path):
    read_features = partial(features.read_segment_features, spark, shop_dir, tmp_path)
    features_df = read_features(
        store="s_2 ", cat="HOME", item="soap\r\nbar", start=str(shop.day_to_date(31))
    )
    assert sorted(features_df.select("id", "d").collect()) == [
        ("soap\r\nbar@s_2 ", day) for day in range(1, 31)
    ]
    scanned_df = spark.read.parquet(*features_df.inputFiles())
    assert (
        scanned_df.select("store_id", "cat_id").distinct().count() == 1
        and scanned_df.count() == 3 * shop.NUM_DAYS
    )

    with pytest.raises(ValueError, match="unknown store_id 's_2'"):
        read_features(store="s_2", cat="HOME")
    for no_match_filters in ({"store": "*", "cat": "HOME"}, {"start": shop.FIRST_DATE}):
        with pytest.raises(ValueError, match="no rows in the 120 days"):
            read_features(**no_match_filters)
    assert Table(spark, f"{tmp_path}/features/rows").version() == 1


def test_compacting_small_appends_does_not_rewrite_large_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfcast.sources.tables.MAX_FOLDERS", 3)
    table = Table(spark, str(tmp_path)).replace(spark.range(10_000))
    (large_folder,) = table.folders()
    for _ in range(5):
        table.append(spark.range(1))
    assert (
        large_folder in table.folders()
        and len(table.folders()) <= 3
        and table.read().count() == 10_005
    )


def test_wrmsse_ignores_predictions_outside_evaluation_window(spark, shop_dir):
    days_df = Inputs(spark, shop_dir).sales_wide.selectExpr(
        "id", f"explode(sequence(1, {shop.NUM_DAYS + 5})) AS d"
    )
    predictions_df = days_df.selectExpr("*", "double(d % 5) AS predicted")
    is_scored = predictions_df["d"].between(shop.NUM_DAYS - 27, shop.NUM_DAYS)
    full_score, in_window_score, out_of_window_score = (
        accuracy.wrmsse_score(spark, shop_dir, predictions=df).first().wrmsse
        for df in (
            predictions_df,
            predictions_df.filter(is_scored),
            predictions_df.filter(~is_scored),
        )
    )
    assert full_score == pytest.approx(in_window_score) and out_of_window_score is None
