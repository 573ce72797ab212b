"""Shared test fixtures.

The tables folder comes from ``TEST_DATA_DIR``, which holds the ``sf0.001``,
``sf0.01`` and ``sf0.1`` folders (and ``odd``, a small copy with nulls,
repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from matchmart.session import local_session


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    session = local_session("matchmart-tests", cores="4", shuffle_partitions=8, checkpoint_dir=tempfile.mkdtemp(prefix="matchmart-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="matchmart-case-")
