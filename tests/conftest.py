import os
import tempfile
import zipfile

import pytest
from pyspark.sql import SparkSession


def _zip_tests() -> str:
    """The tests package as a zip, so Python workers started elsewhere can import its fakes."""
    here = os.path.dirname(os.path.abspath(__file__))
    path = os.path.join(tempfile.mkdtemp(prefix="pushboard-tests-pkg-"), "tests.zip")
    with zipfile.ZipFile(path, "w") as zf:
        for name in os.listdir(here):
            if name.endswith(".py"):
                zf.write(os.path.join(here, name), os.path.join("tests", name))
    return path


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("pushboard-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pushboard-tests-"))
    session.sparkContext.addPyFile(_zip_tests())
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="pushboard-test-")
