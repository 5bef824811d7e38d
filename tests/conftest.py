"""Shared fixtures: one local Spark session and the test dataset folders.

The dataset root comes from the TEST_DATA_DIR environment variable: the folder that holds the
sf0.001, sf0.01 and sf0.1 dataset folders.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from twinledger.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session("*", 8, extra={"spark.driver.memory": "6g"})
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="twinledger-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="twinledger-t-")
