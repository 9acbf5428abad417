import os
import time

import pytest

from orderflow.lake import Lake
from orderflow.session import get_session
from tests import awkward

# The tests run thousands of tiny jobs, so query planning and codegen dominate the runtime.
FAST_TEST_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # PySpark converts collected and literal timestamps using the process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = get_session(
        "orderflow-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            **FAST_TEST_CONF,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """A realistic dataset of about 13,000 orders."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """A small edge-case dataset with nulls, ties, duplicates, hot keys and malformed JSON."""
    return awkward.write_data_set(tmp_path_factory.mktemp("awkward"), rows=900)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """A dataset whose tables are all empty."""
    return awkward.write_data_set(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the realistic and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(tmp_path):
    return Lake(str(tmp_path))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config, restoring it on teardown."""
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
