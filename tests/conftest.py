import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    # Python workers import the library from the repository checkout.
    current = os.environ.get("PYTHONPATH", "")
    if REPO not in current.split(os.pathsep):
        os.environ["PYTHONPATH"] = REPO + (os.pathsep + current if current else "")
    scratch = tempfile.mkdtemp(prefix="postlab-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("postlab-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.postlab.storage.base", os.path.join(scratch, "storage"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return scale_dir("odd")


@pytest.fixture(scope="session")
def mid_dir():
    return scale_dir("sf0.01")


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="postlab-case-")
