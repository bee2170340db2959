"""Shared Spark session and test data fixtures."""

import contextlib
import os
from pathlib import Path

import pytest

from shelfcast.session import start_session
from tests import shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    # Start outside the repository so Python workers cannot import the package, as on a cluster without it installed.
    with contextlib.chdir(tmp_path_factory.mktemp("elsewhere")):
        session = start_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample retail dataset at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]).absolute()


@pytest.fixture(scope="session")
def shop_dir(tmp_path_factory) -> str:
    """Write the ``tests.shop`` tables and return their directory. Tests that modify tables write their own copy."""
    return shop.write(tmp_path_factory.mktemp("shop"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for a single test."""
    overridden_keys = []

    def set_config(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    yield set_config
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def unmerged_partitions(configure):
    """Disable AQE partition coalescing so that small shuffles keep multiple partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def nothing_is_small(configure):
    """Simulate large tables by disabling broadcast joins and lowering the skew threshold to a few kilobytes."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
