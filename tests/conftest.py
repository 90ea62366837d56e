import os
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pytest

from recolake.session import MAX_GROUP_ROWS, build_session
from tests.support import add_files


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default="sf0.01", help="which tables of TEST_DATA_DIR to use"
    )


@pytest.fixture(scope="session")
def event_log(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def spark(event_log, tmp_path_factory):
    session = build_session(
        "tests",
        # Retry failed tasks once, to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(event_log),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir(pytestconfig) -> str:
    """Return the path to a realistic, dirty dataset with a few hundred games."""
    return _get_sample_data_dir(pytestconfig.getoption("sample"))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Return the path to a dataset with a few dozen games."""
    return _get_sample_data_dir("sf0.001")


@pytest.fixture
def tables(spark, tmp_path):
    """Provide a function that appends records to input tables and returns their folder."""
    return partial(add_files, tmp_path / "input")


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "output"


@pytest.fixture(scope="session")
def settings(spark):
    """Provide a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides: dict[str, object]):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, str(value))
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    return override_conf


@pytest.fixture(params=[1_000_000, 16], ids=["whole groups", "split groups"])
def any_group_limit(request, settings):
    """Run a test with a high group size limit, and with one low enough to trigger skew handling."""
    with settings({MAX_GROUP_ROWS: request.param}):
        yield
