import os
import tempfile

import pytest

from tablesmith.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, app_name="tablesmith-tests")
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not sc.getConf().get("spark.checkpoint.dir", None) and not sc.getCheckpointDir():
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablesmith-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    """A new scratch folder for one test."""
    return tempfile.mkdtemp(prefix="tablesmith-test-")


@pytest.fixture(scope="session")
def spark_session_for_property(spark):
    """The shared session under a name hypothesis does not reset between examples."""
    return spark
