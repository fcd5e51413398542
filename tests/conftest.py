"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from starforge.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    # A fresh scratch folder for this run's checkpoints and staged tables.
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", shuffle_partitions=8, driver_memory="8g",
                            checkpoint_dir=scratch)
    yield session
    session.stop()


@pytest.fixture
def scratch(spark) -> str:
    """A new folder under the session's shared folder, for one test."""
    from starforge.session import run_dir
    return run_dir(spark, "test")
