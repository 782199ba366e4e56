import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from footfall.session import (
    BROADCAST_BYTES_CONF,
    HOT_GROUP_ROWS_CONF,
    create_local_session,
)
from footfall.workspace import CHECKPOINT_DIR_CONF

pytest.register_assert_rewrite("tests.comparison", "tests.expectations")

# Force small tables through the large-table code paths, in a time zone with daylight saving time.
STRESS_SETTINGS = {
    BROADCAST_BYTES_CONF: "-1",
    HOT_GROUP_ROWS_CONF: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        CHECKPOINT_DIR_CONF: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
    }
    session = create_local_session(settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for name, value in STRESS_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(params=["spark", "strained_spark"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"
