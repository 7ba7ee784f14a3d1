import os

import pytest
from pyspark.sql import SparkSession

from churnlens.sources.store import Store
from tests import odd_rows
from tests.helpers import write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that retries a failed task once.

    The session time zone observes daylight saving time; results must not depend on it.
    """
    session = (
        SparkSession.builder.master("local[4, 2]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_export_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the exports sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_export_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_sample_export_dir("sf0.1")


@pytest.fixture(scope="session")
def odd():
    return odd_rows.build_edge_case_rows()


@pytest.fixture(scope="session")
def odd_dir(spark, odd, tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("odd"), odd)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def odd_store(spark, tmp_path, odd_dir):
    return Store(spark, str(tmp_path / "store"), odd_dir)


@pytest.fixture
def settings(spark):
    """Override session config for the duration of one test."""
    previous = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            previous.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in previous.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
