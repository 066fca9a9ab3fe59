import os
import tempfile

import pytest

from ridemart.session import build_session

FEEDS = ("trips", "payments", "riders", "stations")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def feeds_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("ridemart-tests", master="local[8]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ridemart-test-checkpoints-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="ridemart-test-")
