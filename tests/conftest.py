"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from clickback.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", 8, "clickback-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder below the checkpoint root for tables a test writes."""
    from clickback.session import new_work_dir

    return new_work_dir(spark, "test")
