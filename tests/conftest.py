import os
from pathlib import Path

import pytest

from starsift.session import build_session, configured
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import LARGE_INPUT_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "starsift tests",
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.default.parallelism": "3",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables at each scale factor."""
    data_dir = os.environ.get("TEST_DATA_DIR")
    if not data_dir:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Return a data directory of small tables with nulls, duplicates and extreme values."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_INPUT_SETTINGS):
        yield
