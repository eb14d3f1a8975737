"""Session-wide fixtures for the test suite."""

from __future__ import annotations

import tempfile

import pytest

from helpers import make_spark


@pytest.fixture(scope="session")
def spark():
    yield make_spark()


@pytest.fixture(scope="session")
def scratch(spark):
    """A fresh folder for outputs of this test run."""
    return tempfile.mkdtemp(prefix="tessera-test-")
