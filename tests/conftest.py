"""Shared fixtures: one local session for the whole run, with its warehouse
and checkpoint folders in a fresh scratch folder, and the test data folders
taken from TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from tagtide.session import build_session


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="tagtide-test-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        master="local[4]", app_name="tagtide-tests", shuffle_partitions=8,
        **{"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
           "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
           "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
