import os

import pytest

from tallyflow.operators.joins import BROADCAST_BYTES_SETTING
from tallyflow.operators.prefilters import BLOOM_SETTINGS
from tallyflow.operators.skew import HOT_KEY_ROWS_SETTING
from tallyflow.session import build_session, session_settings
from tests.support.odd_data import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.local.dir": str(tmp_path_factory.mktemp("shuffles")),
        # Use a zone with daylight saving time to check that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def large_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(str(edge_case_dir))
    return str(edge_case_dir)


@pytest.fixture
def as_if_large(spark):
    """Force large-data query plans by lowering the hot-key and Bloom filter thresholds and disabling broadcasts."""
    settings = {
        HOT_KEY_ROWS_SETTING: 60,
        BROADCAST_BYTES_SETTING: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(
        spark, {**settings, f"{BLOOM_SETTINGS}.applicationSideScanSizeThreshold": 0}
    ):
        yield
