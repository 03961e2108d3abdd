"""Compare each named query with its independent DuckDB reference SQL on three datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from opsglass.catalog import QUERIES
from opsglass.statements import load_statement, list_statement_names
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = sorted(set(QUERIES) & set(list_statement_names()))
QUERIES_WITHOUT_SQL = sorted(set(QUERIES) - set(QUERIES_WITH_SQL))

# The edge-case dataset uses an unusual time zone and forces the join and time-slicing strategies for large tables.
SETTINGS = {
    "sample_dir": {},
    "odd_dir": {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.opsglass.broadcastBytes": "-1",
        "spark.opsglass.sliceRows": "2",
    },
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=SETTINGS)
def results(request, spark):
    """Return the dataset directory and a completed future for each selected query.

    Planning dominates the runtime of queries this small, so they run concurrently.
    """
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    for key, value in SETTINGS[request.param].items():
        session.conf.set(key, value)
    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    }

    def run_query(name):
        return QUERIES[name](session, data_dir).toArrow()

    with ThreadPoolExecutor(4) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        futures = {
            name: (stream_pool if name.startswith("stream") else batch_pool).submit(
                run_query, name
            )
            for name in query_names
        }
    return data_dir, futures


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, name):
    data_dir, futures = results
    assert_matches_sql(futures[name].result(), load_statement(name), data_dir)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_reference_sql_accept_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == (
        24 if name == "traffic_forecast" else 0
    )
