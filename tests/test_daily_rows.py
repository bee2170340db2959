"""Tests that stored daily rows match the feature table, regardless of which writer produces the files."""

import math
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.plans.common import load_features
from shelfcast.settings import DEFAULTS
from shelfcast.sources import files
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.scratch import checkpoint
from shelfcast.sources.tables import Table


def collect_as_strings(df):
    """Return the dtypes and the sorted rows as strings, so that NaN equals itself and differs from null."""
    return df.dtypes, sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def features(spark, shop_dir):
    base_features = load_features(
        Inputs(spark, shop_dir), replace(DEFAULTS.features, compare_prices=True)
    )
    # Inject synthetic invalid prices: NaN, infinity and zero.
    invalid_price_expr = "CASE week WHEN 2 THEN double('NaN') WHEN 4 THEN double('inf') WHEN 6 THEN 0D ELSE price END"
    price_columns = {
        name: F.expr(f"transform({name}, (price, week) -> {invalid_price_expr})")
        for name in ("prices", "filled_prices")
    }
    return base_features.with_series(
        checkpoint(base_features.series.withColumns(price_columns).coalesce(2))
    )


def test_table_excludes_files_from_failed_attempts(spark, tmp_path):
    def write_attempts(output_dir):
        for attempt in ("lost", "kept"):
            spark.range(3).write.parquet(f"{output_dir}/{attempt}")
        return [("all", "kept")]

    table = Table(spark, str(tmp_path), "'all'").adopt(
        spark.range(3), write_attempts, keep_others=False
    )
    assert table.read().count() == 3 and [
        Path(directory).name for directory in table.folders()
    ] == ["kept"]
