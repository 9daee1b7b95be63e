"""Shared fixtures: one local Spark session and the folder of sample tables.

The sample tables live in the folder named by the ``TEST_DATA_DIR``
environment variable, which holds ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from towerlens.session import OUTPUT_DIR_KEY, build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_dir(data_root: str) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root: str) -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="towerlens-test-", dir="/tmp")
    session = build_session("local[4]", shuffle_partitions=8, app="towerlens-tests")
    session.conf.set(OUTPUT_DIR_KEY, scratch + "/out")
    session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    yield session
    session.stop()
