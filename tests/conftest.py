import os
import tempfile

import pytest

from finlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="finlens-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if s.sparkContext.getCheckpointDir() is None:
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="finlens-tests-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="finlens-test-")
