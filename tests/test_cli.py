"""Tests for the command-line interface and settings overrides."""

import json

import pytest

from shelfcast.cli import main, configure_shuffle_partitions, override_setting
from shelfcast.settings import DEFAULTS
from tests import shop


def test_job_runs_with_setting_overrides(spark, shop_dir, tmp_path):
    main(
        [
            "rolling_features",
            "--data",
            shop_dir,
            "--result",
            f"{tmp_path}/rows",
            "--set",
            "features.windows=3",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/rows").columns == [
        "id",
        "date",
        "rmean_3",
        "rstd_3",
    ]


def test_selection_arguments_filter_segment_features(spark, shop_dir, tmp_path):
    selection_args = [
        "--store",
        "S_2",
        "--cat",
        "FOOD",
        "--item",
        "Tea",
        "--start",
        "2015-10-08",
    ]
    main(
        [
            "read_segment_features",
            "--data",
            shop_dir,
            "--result",
            f"{tmp_path}/rows",
            *selection_args,
        ]
    )
    assert [row.id for row in spark.read.parquet(f"{tmp_path}/rows").collect()] == [
        "Tea@S_2"
    ] * 2


def test_single_request_is_served_from_published_reports(
    spark, shop_dir, tmp_path, capsys
):
    main(["publish_selection_reports", "--data", shop_dir, "--out", str(tmp_path)])
    main(["--ask", shop.body(item="tea"), "--out", str(tmp_path)])
    assert len(json.loads(capsys.readouterr().out.splitlines()[-1])["forecast"]) == 7


def test_shuffle_partitions_scale_with_input_size_unless_configured(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfcast.cli.PARTITION_BYTES", 10)
    (tmp_path / "sales_wide.csv").write_bytes(bytes(50_000))
    session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    configure_shuffle_partitions(session, str(tmp_path))
    assert session.conf.get(conf_key) == "8"
    session.conf.unset(conf_key)
    configure_shuffle_partitions(session, str(tmp_path))
    assert session.conf.get(conf_key) == "5000"


def test_default_settings_use_full_training_schedule():
    assert (DEFAULTS.boosting.learning_rate, DEFAULTS.boosting.max_rounds) == (
        0.01,
        3000,
    )


def test_overrides_preserve_setting_types():
    assert (
        override_setting(DEFAULTS, "features.fill_prices", "False").features.fill_prices
        is False
    )
    assert override_setting(DEFAULTS, "forecast.cap", "80").forecast.cap == 80.0
    assert override_setting(DEFAULTS, "model_dir", "runs/1").model_dir == "runs/1"


@pytest.mark.parametrize(
    "arguments",
    [
        ["--set", "features.gap=0"],
        ["--set", "boosting.power=2"],
        ["--set", "boosting.max_leaves=1000"],
        ["--csv", "sales_wide=elsewhere.csv"],
        ["--set", "features=1"],
        ["--set", "x=1"],
        ["--out", "x"],
        ["--store", "S_2"],
        ["--ask", "{}"],
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        main(["rolling_features", "--data", "anywhere", *arguments])
