"""Shared fixtures: one local Spark session and the test-data folder from TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from paysift.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "paysift-tests", {"spark.sql.shuffle.partitions": "8",
                                                          "spark.default.parallelism": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="paysift-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_root(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def mid_root(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_root(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder for one test's written tables."""
    from paysift.sources.storage import new_run_dir
    return new_run_dir(spark, "tests")
