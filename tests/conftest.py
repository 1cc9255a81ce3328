"""Shared fixtures: one local Spark session with a private checkpoint folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from cohortkit.session import build_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="cohortkit-tests-")
    session = build_session("local[4]", shuffle_partitions=4, checkpoint_dir=folder,
                            extra_conf={"spark.driver.memory": "6g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 data folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)
