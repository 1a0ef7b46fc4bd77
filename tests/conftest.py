import os

import pytest

from thermocline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("thermocline-tests", master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return f"{data_dir}/sf0.001"
