import os

import pytest
from pyspark.sql import SparkSession

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    """A folder of input tables under TEST_DATA_DIR: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(TEST_DATA_DIR, name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (SparkSession.builder.master("local[*]")
               .appName("adlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
