"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from shelfmatch.settings import BROADCAST_BYTES, DIRECT_GROUP_SIZE, ROWS_PER_TASK
from tests import sample_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with an unusual time zone and charset to catch reliance on either."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.extraJavaOptions", "-Dfile.encoding=US-ASCII")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a ``Setting`` for the duration of one test."""
    overridden_keys = []

    def override_setting(setting, value):
        overridden_keys.append(setting.key)
        spark.conf.set(setting.key, str(value))

    yield override_setting
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(configure):
    """Lower the size thresholds so small tables exercise the shuffle, salting and index paths."""
    configure(BROADCAST_BYTES, 0)
    configure(ROWS_PER_TASK, 40)
    configure(DIRECT_GROUP_SIZE, 3)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return sample_tables.write(
        tmp_path_factory.mktemp("odd"), sample_tables.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return sample_tables.write(tmp_path_factory.mktemp("empty"), {})
