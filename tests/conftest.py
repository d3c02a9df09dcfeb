import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from callgrid.session import build_session

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session("local[*]", 8, "callgrid-tests", {"spark.checkpoint.dir": folder,
                                                        "spark.sql.warehouse.dir": folder + "/warehouse"})
    s.sparkContext.setCheckpointDir(folder)
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
