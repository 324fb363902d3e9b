"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from offerlens.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "offerlens-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="offerlens-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")
