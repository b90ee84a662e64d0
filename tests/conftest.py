import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from probeloom.settings import MAX_BROADCAST_BYTES, MAX_MEMORY_ROWS, MAX_SORT_ROWS
from tests.awkward_tables import make_edge_case_tables, write_tables
from tests.support import override_spark_conf


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a non-UTC time zone to catch code that assumes UTC."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the provided dataset and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def everything_is_large(spark: SparkSession) -> Iterator[None]:
    """Lower the size limits so that small tables use the plans for skewed groups and large lookups."""
    overrides = {
        MAX_MEMORY_ROWS.key: 40,
        MAX_SORT_ROWS.key: 20,
        MAX_BROADCAST_BYTES.key: 1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with override_spark_conf(spark, overrides):
        yield


@pytest.fixture
def only_hot_keys_broadcast(spark: SparkSession) -> Iterator[None]:
    """Treat a key with 1,000 rows as hot, and disable AQE so Spark does not handle the skew itself."""
    overrides = {
        MAX_MEMORY_ROWS.key: 500,
        MAX_SORT_ROWS.key: 500,
        MAX_BROADCAST_BYTES.key: 1000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.files.minPartitionNum": 8,
    }
    with override_spark_conf(spark, overrides):
        yield


@pytest.fixture(params=["usual", "split"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default plans and once with the skew-handling plans."""
    if request.param == "split":
        request.getfixturevalue("everything_is_large")
