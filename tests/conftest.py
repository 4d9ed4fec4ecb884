import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_dir(scale: str) -> str:
    """Folder of one scale ('sf0.001', 'sf0.01', 'sf0.1' or 'odd') of the test tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from vouchgraph.session import build_session

    session = build_session(
        "local[4]", app_name="vouchgraph-tests", shuffle_partitions=8,
        extra={"spark.driver.memory": "4g", "spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vouchgraph-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="vouchgraph-test-")
