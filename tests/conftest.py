"""Shared fixtures for Spark sessions and input tables."""

import os
from pathlib import Path

import pytest

from dimhist.session import build_session
from dimhist.settings import BROADCAST_KEYS, BROADCAST_ROWS, HOT_KEY_ROWS
from tests.dirty_tables import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """A non-UTC session with low thresholds, so small inputs exercise large-data code paths."""
    session = spark.newSession()
    for name, value in {
        HOT_KEY_ROWS.name: "8",
        BROADCAST_KEYS.name: "20",
        BROADCAST_ROWS.name: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/St_Johns",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(params=["spark", "strained_spark"])
def either_spark(request):
    """Run a test with both the default session and the low-threshold session."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory) -> Path:
    """Small input tables with many nulls, ties, duplicates and overlaps, and one hot key."""
    return write_tables(tmp_path_factory.mktemp("dirty"), rows=900)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    """Empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), rows=0)
