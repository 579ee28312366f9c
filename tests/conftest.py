import os

import pytest

from storepulse.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]", app_name="storepulse-tests", shuffle_partitions=4,
        extra={"spark.sql.autoBroadcastJoinThreshold": "-1",
               "spark.default.parallelism": "4"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
