"""Shared fixtures for the local SparkSession and test data directories."""

import os
from pathlib import Path

import pytest

from reelwise.runtime import build_session
from reelwise.sources.store import Store
from tests.support import tables
from tests.support.sessions import CLUSTER_LIKE_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a four-core local session that retries failed tasks once, to mimic a cluster."""
    local_settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn300m -XX:TieredStopAtLevel=1 "
        "-XX:ReservedCodeCacheSize=256m",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("local[4,2]", local_settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def samples():
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples):
    """Return the path of the smallest sample dataset."""
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(samples):
    """Return the path of a sample dataset with enough ratings for stable error metrics."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small edge-case tables with nulls, duplicates, ties, hot keys and malformed text."""
    return tables.write(tmp_path_factory.mktemp("odd"), tables.edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write all tables with no rows."""
    return tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def cluster_shaped(spark):
    """Force small tables through the code paths used for cluster-scale data."""
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture(params=["local", "cluster_shaped"])
def any_shape(request):
    """Run a test with both local and cluster-like settings."""
    if request.param == "cluster_shaped":
        request.getfixturevalue("cluster_shaped")
