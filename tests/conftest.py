"""Shared fixtures: one local session for the whole run, and the folder of
feed tables named by the TEST_DATA_DIR environment variable."""

from __future__ import annotations

import os
import sys
import tempfile
import uuid

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir() -> str:
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.skip("TEST_DATA_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def spark():
    from patentlens.session import build_session
    session = build_session("local[8]", shuffle_partitions=8, driver_memory="8g")
    session.sparkContext.setLogLevel("ERROR")
    # Tests run on one machine: use a fresh local folder when the session
    # does not name a shared one.
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="patentlens-tests-"))
    # Stored derived tables are keyed by their inputs, not by the code that
    # built them: each test run starts from its own empty namespace.
    session.conf.set("patentlens.store.namespace", f"tests-{uuid.uuid4().hex}")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    from tests.compare import duckdb_connection
    return duckdb_connection(sf001)
