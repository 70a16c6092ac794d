import os
from pathlib import Path

import pytest

from shelfroute.operators.running import CHUNK_ROWS_SETTING
from shelfroute.session import build_session
from shelfroute.sources.scratch import SHARED_FOLDER_SETTING
from tests.crowded_library import generate_dense_tables
from tests.support import settings, write_library


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            # Use a large, fractional UTC offset to expose any dependence on the time zone.
            "spark.sql.session.timeZone": "Australia/Adelaide",
            SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def crowded_dir(tmp_path_factory):
    return write_library(
        tmp_path_factory.mktemp("crowded"), **generate_dense_tables(seed=1)
    )


@pytest.fixture(params=["sample_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def library(tmp_path):
    """Return a factory that writes the given tables (others empty) and returns their directory."""
    return lambda **tables: write_library(tmp_path / "data", **tables)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def small_pieces(spark):
    """Lower the chunk size so that any key with more than a few dozen rows is a hot key."""
    with settings(spark, {CHUNK_ROWS_SETTING: "40"}):
        yield
