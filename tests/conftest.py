"""Shared fixtures: one local session for the whole run, and the data folders.

The data root comes from the TEST_DATA_DIR environment variable (the folder that holds
sf0.001, sf0.01 and sf0.1); tests that need it are skipped when it is unset.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from fillsight.session import build_session, work_folder


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8, driver_memory="6g")
    session.sparkContext.setLogLevel("ERROR")
    # The session's checkpoint folder is used when set; otherwise a private one is made.
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="fillsight-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
    work_folder(session)
    yield session


def data_root() -> str | None:
    return os.environ.get("TEST_DATA_DIR")


@pytest.fixture(scope="session")
def data_dir():
    root = data_root()
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    root = data_root()
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.001")
