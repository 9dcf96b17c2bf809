import os
import tempfile

import pytest

from larder.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("larder-tests", cores="2", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="larder-test-checkpoints-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="larder-test-out-")
