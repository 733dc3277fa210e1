from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from fleetlife.plans import sizing
from fleetlife.queries.catalog import all_queries
from fleetlife.session import build_session
from tests.awkward_fleet import write_edge_case_fleet

ORDINARY = "fleet_data"
AWKWARD = "odd_rows_as_if_huge"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "fleetlife-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            # Avoid truncating input paths in query plans.
            "spark.sql.maxMetadataStringLength": "1000",
            # Use a non-UTC time zone to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def as_if_huge(spark):
    """Return a session with size thresholds low enough to run small tables through large-table code paths."""
    session = spark.newSession()
    session.conf.set(sizing.CHUNK_ROWS, 40)
    session.conf.set(sizing.BROADCAST_BYTES, 0)
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    return write_edge_case_fleet(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def scenarios(spark, as_if_huge, data_root, awkward_dir):
    return {ORDINARY: (spark, data_root / "sf0.01"), AWKWARD: (as_if_huge, awkward_dir)}


@pytest.fixture(params=[ORDINARY, AWKWARD])
def data_dir(request, scenarios) -> Path:
    """Parametrize a test over the standard and edge-case datasets."""
    return scenarios[request.param][1]


@pytest.fixture(scope="module")
def pending_results(request, scenarios):
    """Run the queries for a module's selected tests concurrently, as a single query leaves cores idle."""

    def run_query(test):
        session, input_dir = scenarios[test.callspec.params["data_dir"]]
        (query_name,) = test.get_closest_marker("query").args
        return all_queries()[query_name](session, str(input_dir)).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            test.nodeid: pool.submit(run_query, test)
            for test in request.session.items
            if test.module is request.module and test.get_closest_marker("query")
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, data_dir, pending_results):
    """Return the result of running the query named in the test's ``query`` marker on ``data_dir``."""
    return pending_results[request.node.nodeid].result()
