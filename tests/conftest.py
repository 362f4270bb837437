"""Fixtures shared by all tests. TEST_DATA_DIR points to the directory of sample tables."""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch

import pytest

from fundtrail.operators.ranking import HOT_GROUP_ROWS_KEY
from fundtrail.session import build_session
from tests import odd_tables
from tests.support import settings


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default="sf0.01", help="the folder in TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession that retries failed tasks, as a cluster does."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Compilation dominates these many small queries, so use fast JIT and cache the code.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir(request) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("sample"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write(data_dir)
    return str(data_dir)


@pytest.fixture
def at_scale(spark):
    """Force large-data code paths: no broadcast joins, and 3 rows make a hot key or large file."""
    with (
        settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": -1, HOT_GROUP_ROWS_KEY: 2}
        ),
        patch("fundtrail.sources.documents.RECORDS_PER_PART", 2),
    ):
        yield


@pytest.fixture(scope="session")
def outcomes() -> dict:
    return {}


@pytest.fixture
def together(request, outcomes):
    """Run ``check(name)`` concurrently for a test's selected cases and re-raise this case's error.

    Small queries spend most of their time in planning, so running several keeps the cores busy.
    """

    def run(check: Callable[[str], None], name: str) -> None:
        if request.function not in outcomes:
            cases = (
                item
                for item in request.session.items
                if item.function is request.function
            )
            case_names = [case.callspec.params["name"] for case in cases]
            with ThreadPoolExecutor(4) as pool:
                outcomes[request.function] = {
                    case_name: pool.submit(check, case_name) for case_name in case_names
                }
        outcomes[request.function][name].result()

    return run
