"""Shared Spark session and data folders for the test suite."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from galeforce.session import local_session

    warehouse = tempfile.mkdtemp(prefix="galeforce-warehouse-")
    session = local_session(cores=4, shuffle_partitions=4, app="galeforce-tests",
                            extra={"spark.sql.warehouse.dir": warehouse})
    # Tests run locally, so a temporary folder serves as the shared folder.
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="galeforce-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows data set")
    return path
