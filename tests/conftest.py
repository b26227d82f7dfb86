import os

import pytest

from chainwright.session import session_builder
from tests.awkward_feed import write_edge_case_feed, write_empty_feed

# Without its native library, Hadoop spawns a chmod process for each local file; vfork is cheapest.
JVM_OPTIONS = "-XX:+UseParallelGC -Xms2g -Djdk.lang.Process.launchMechanism=vfork"


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="the folder of TEST_DATA_DIR to check on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("*")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a large, fractional UTC offset to catch jobs that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder with the sample tables")
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_feed(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_feed(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
