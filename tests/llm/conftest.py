from collections.abc import Iterator

import pytest
from hypothesis import settings

from squadlake import session

settings.register_profile("repeatable", derandomize=True, deadline=None, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="package")
def spark(spark) -> Iterator:
    """Yield the shared session with fewer shuffle partitions, since each starts a Python task."""
    with session.overridden(spark, {"spark.sql.shuffle.partitions": 4}):
        yield spark


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"
