import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from squadlake import session
from tests.support import data_folders


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a SparkSession with two attempts per task and a time zone far from UTC."""
    spark = session.build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    """Force large-table code paths by disabling broadcasts and lowering the hot-key threshold."""
    settings = {
        session.BROADCAST_BYTES: 0,
        session.MIN_SLICE_ROWS: 3,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": 3,
    }
    with session.overridden(spark, settings):
        yield


@pytest.fixture(params=["small", "huge"])
def at_any_size(request) -> None:
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return data_folders.write(
        tmp_path_factory.mktemp("odd"), data_folders.generate_edge_case_tables()
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return data_folders.write(tmp_path_factory.mktemp("empty"), {})
