import os

import pytest

from footfall.session import build_session
from tests.awkward import make_edge_case_tables
from tests.support import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use an unusual time zone to expose results that depend on the session time zone.
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides session config for the duration of the test."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(set_conf):
    """Disable AQE partition coalescing so that small shuffles use all partitions, as large ones would."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(params=["broadcast", "shuffled"])
def join_mode(request, set_conf):
    """Run a test twice: with lookup tables under the broadcast threshold, and with them over it."""
    if request.param == "shuffled":
        set_conf("spark.footfall.broadcastLimitBytes", "0")
        set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    return request.param


def sample_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_data():
    return sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))
