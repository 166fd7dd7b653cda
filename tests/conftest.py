import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TEST_DATA_DIR = os.environ.get("TEST_DATA_DIR")


def data_dir(sf: str) -> str:
    if not TEST_DATA_DIR:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(TEST_DATA_DIR, sf)


@pytest.fixture(scope="session")
def spark():
    from bazaar.session import build_session

    session = build_session("local[4]", shuffle_partitions=8, app="bazaar-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bazaar-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")
