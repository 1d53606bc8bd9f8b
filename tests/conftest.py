"""Fixtures for the shared Spark session, an empty per-test warehouse and data directories."""

import os
from pathlib import Path

import pytest

from playmart.operators.groups import SMALL_GROUP_ROWS
from playmart.session import SHARED_FOLDER_SETTING, build_session
from playmart.sources.warehouse import Warehouse
from tests.support import awkward
from tests.support.rows import write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with one task retry and a non-UTC zone to expose time zone dependence."""
    session = build_session(
        "local[*,2]",
        {
            SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            # As on a cluster, Python workers cannot import from the working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def crowded_dir(tmp_path_factory):
    """Write skewed events with one user and one session too large to collect in a single task."""
    events = awkward.make_skewed_events(2 * SMALL_GROUP_ROWS)
    return write_data_dir(tmp_path_factory.mktemp("crowded"), staging_events=events)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over typical data and edge cases with nulls, ties and duplicates."""
    return request.getfixturevalue(request.param)
