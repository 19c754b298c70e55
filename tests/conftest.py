"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from bloomcart.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", 8, "bloomcart-tests")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bloomcart-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]
