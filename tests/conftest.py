import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from spokewise import queries
from spokewise.session import build_session
from tests.odd_tables import write_edge_case_tables, write_tables


def _is_query_test(item) -> bool:
    return "result" in item.fixturenames


def pytest_collection_modifyitems(items):
    """Run query result tests last so that their background queries have time to finish."""
    items.sort(key=_is_query_test)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "2",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("spokewise-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory) -> dict[str, str]:
    """Return the directories of the medium-sized sample, edge-case and empty datasets."""
    return {
        "sample": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd")),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session", autouse=True)
def query_runs(spark, folders, request):
    """Run the selected queries in the background, since a single job leaves most cores idle."""

    def run_query(query_name: str, dataset: str):
        return getattr(queries, query_name)(
            spark.newSession(), folders[dataset]
        ).toArrow()

    cases = (
        item.callspec.params for item in filter(_is_query_test, request.session.items)
    )
    unique_cases = dict.fromkeys((case["name"], case["data"]) for case in cases)
    pool = ThreadPoolExecutor(3)
    yield {case: pool.submit(run_query, *case) for case in unique_cases}
    pool.shutdown(cancel_futures=True)
