import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tickwise-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tickwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = f"{data_root()}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd data set beside the scale factors")
    return path


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="tickwise-case-")
