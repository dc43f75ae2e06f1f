import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.made_up import write_empty_tables, write_faulty_tables

# Test inputs are tiny, so planning and compilation dominate the runtime. These settings speed up both.
FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("pricepanel-tests")
        .config("spark.driver.memory", "6g")
        .config(map=FAST_STARTUP_CONF)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(test_data) -> str:
    return str(test_data / "sf0.1")


@pytest.fixture(scope="session")
def faulty_dir(tmp_path_factory) -> str:
    return write_faulty_tables(tmp_path_factory.mktemp("faulty"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "faulty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample dataset and the synthetic faulty dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample_dir", "large_dir", "faulty_dir"])
def any_size_dir(request) -> str:
    """Like ``data_dir``, plus the large sample, for bounds that must hold at any scale."""
    return request.getfixturevalue(request.param)
