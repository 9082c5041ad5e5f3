"""Shared fixtures: one local Spark session and the test data folder.

The folder holding the sf0.001, sf0.01 and sf0.1 datasets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from premises.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]", 4, app_name="premises-tests", checkpoint_dir=tempfile.mkdtemp(prefix="premises-test-ckpt-")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="premises-test-")
