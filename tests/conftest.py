"""Shared fixtures. `TEST_DATA_DIR` names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os

import pytest

from opsglass.session import build_session
from opsglass.sources.tables import load_table
from tests.building import rows_to_arrow, build_input_table, write_tables
from tests.odd_tables import EdgeCaseTableGenerator


@pytest.fixture(scope="session", autouse=True)
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.retainedExecutions": "50",
    }
    session = build_session("opsglass tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_dir(size: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], size)


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), EdgeCaseTableGenerator(seed=1).all()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def sample(spark, sample_dir):
    """Return a function that loads a sample table by name."""
    return lambda name: load_table(spark, sample_dir, name)


@pytest.fixture
def table(spark):
    """Return a function that builds an input table from dictionaries."""
    return lambda name, rows: spark.createDataFrame(build_input_table(name, rows))


@pytest.fixture
def frame(spark):
    """Return a function that builds a DataFrame from a schema and tuples."""
    return lambda schema, rows: spark.createDataFrame(rows_to_arrow(schema, rows))


@pytest.fixture
def dest(tmp_path):
    return str(tmp_path)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings, and restore them after the test."""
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
def no_broadcast(configure):
    """Disable broadcast joins to exercise the code paths used for large tables."""
    configure(
        {
            "spark.opsglass.broadcastBytes": "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
