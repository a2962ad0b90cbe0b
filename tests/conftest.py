"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; the tests read the tables from there and never write to it.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from restate.session import get_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def sf(request, data_dir) -> str:
    """Table folders the result-SQL comparisons run on: a regular one and one with
    nulls, stored copies of rows and repeated keys."""
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[8]", shuffle_partitions=8,
                          spark__ui__showConsoleProgress="false")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="restate-test-"))
    yield session
