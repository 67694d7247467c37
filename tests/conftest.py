"""Shared fixtures: one local Spark session and the table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from shoplens.session import build_session
from tables import tables_root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        shuffle_partitions=8,
        **{"spark.driver.memory": "4g", "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))},
    )
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(tables_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(tables_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(tables_root(), "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="shoplens-test-")
