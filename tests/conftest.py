from __future__ import annotations

import os

import pytest

from rentloom.session import build_session
from tests import awkward_data
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Update the status store after every task so ``get_shuffle_write_bytes`` is exact.
        "spark.ui.liveUpdate.period": "0",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def market_dir() -> str:
    """Return a data directory of realistic listings: 1,500 for training and 400 for scoring."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_data.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a data directory in which every table except the saved model is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), saved_model=awkward_data.MODEL
    )
