"""One local Spark session for all tests."""

from __future__ import annotations

import tempfile

import pytest

from snaplake.session import build_session, ensure_shared_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="snaplake-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    ensure_shared_dir(session, tempfile.mkdtemp(prefix="snaplake-tests-"))
    yield session
