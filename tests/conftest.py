import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import ReferenceTables
from tests.odd_rows import EDGE_CASE_ROWS
from twintext.runtime import BROADCAST_LIMIT_SETTING
from twintext.session import build_session
from twintext.sources.tables import SCHEMAS


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.001", help="subfolder of TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Keep multiple partitions even for small inputs to exercise partition boundaries.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
            "spark.default.parallelism": "3",
            # Use a time zone with DST to catch accidental conversions of timezone-naive timestamps.
            "spark.sql.session.timeZone": "Europe/Berlin",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spark_without_broadcast(spark):
    """Return a session that treats every table as too large to broadcast."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory):
    """Return the test tables with edge-case rows appended."""
    source_dir = Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption(
        "--tables"
    )
    data_dir = tmp_path_factory.mktemp("tables")
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_cases = [
            dict(zip(table.column_names, row, strict=True))
            for row in EDGE_CASE_ROWS.get(name, [])
        ]
        extended = pa.concat_tables(
            [table, pa.Table.from_pylist(edge_cases, table.schema)]
        )
        pq.write_table(extended, data_dir / f"{name}.parquet")
    return ReferenceTables(str(data_dir))


@pytest.fixture(scope="module")
def running_queries(request, spark, tables):
    """Yield futures for the module's selected test queries, run concurrently to save time."""

    def run_query(query):
        return query(spark, tables.folder).toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    queries = dict.fromkeys(
        mark.args[0] for item in selected_tests for mark in item.iter_markers("query")
    )
    with ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(run_query, query) for query in queries}


@pytest.fixture
def answer(request, running_queries):
    """Return the result of the query in the test's ``query`` marker as an Arrow table."""
    return running_queries[request.node.get_closest_marker("query").args[0]].result()
