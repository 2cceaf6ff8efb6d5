"""Shared fixtures for Spark sessions and test data directories."""

import os

import pytest

from tests.support.awkward import EdgeCaseTableGenerator
from tests.support.sessions import create_stress_session
from tests.support.tables import write_data_dir
from waystone.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    return create_stress_session(spark)


@pytest.fixture
def measured_spark(spark):
    """Return a session with no auto-broadcast or partition coalescing, where Hadoop metrics count all Parquet reads."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("parquet.hadoop.vectored.io.enabled", False)
    return session


@pytest.fixture(params=["spark", "strained_spark"])
def any_spark(request):
    """Parametrize a test over the default and stress sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir():
    data_root = os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR does not name the sample tables' folder"
    )
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables():
    return EdgeCaseTableGenerator(seed=1).build()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables):
    return write_data_dir(tmp_path_factory.mktemp("awkward"), awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})
