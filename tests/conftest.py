"""Shared fixtures and hooks that run the Spark tests concurrently.

On tiny tables, query planning dominates Spark's run time. All tests that use only the shared
fixtures are therefore submitted to a thread pool up front, each with its own session and temporary
directory. Their results are reported in the usual order.
"""

import inspect
import os
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from rookledger.session import build_session
from rookledger.sources.database import Database
from tests.messy_federation import generate_messy_tables
from tests.support import write_tables

SHARED_FIXTURES = {
    "spark",
    "tmp_path",
    "sample_dir",
    "messy_dir",
    "folders",
    "stop_at_commit",
}
OUTCOME_KEY = pytest.StashKey()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            # The JVM's optimizing compiler costs more than it saves on thousands of tiny queries.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Path to a sample federation dataset of about 1,500 players and 25,000 games."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Path to a tiny federation dataset full of nulls, ties, duplicates and invalid values."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), files=3, **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def folders(sample_dir, messy_dir, tmp_path_factory):
    """Paths to the sample, messy and empty datasets, keyed by name."""
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return {"sample": sample_dir, "messy": messy_dir, "empty": empty_dir}


@pytest.fixture(scope="session")
def stop_at_commit():
    """Map a folder to 'before' or 'after' to inject a failure before or after its next commit."""
    failure_points = {}
    original_commit = Database.commit

    def commit_with_failure(db):
        failure_point = failure_points.pop(db.folder.path.removeprefix("file:"), None)
        if failure_point != "before":
            original_commit(db)
        if failure_point:
            raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Database, "commit", commit_with_failure)
        yield failure_points


@pytest.fixture(scope="session")
def started_tests(request, spark, tmp_path_factory):
    def resolve_fixture(name):
        if name == "spark":
            return spark.newSession()
        if name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        return request.getfixturevalue(name)

    # Otherwise each JVM call waits 5 ms for the GIL whenever another test is CPU-bound in Python.
    sys.setswitchinterval(0.001)
    pool = ThreadPoolExecutor(min(os.cpu_count(), 8))
    for item in request.session.items:
        if "started_tests" in item.fixturenames and OUTCOME_KEY not in item.stash:
            fixtures = {
                name: resolve_fixture(name) for name in _get_required_fixtures(item)
            }
            item.stash[OUTCOME_KEY] = pool.submit(
                item.obj, **_get_params(item), **fixtures
            )
    yield
    pool.shutdown(cancel_futures=True)


def pytest_collection_modifyitems(items):
    for item in items:
        if {"spark"} <= _get_required_fixtures(item) <= SHARED_FIXTURES:
            item.fixturenames = [*item.fixturenames, "started_tests"]


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    if OUTCOME_KEY in pyfuncitem.stash:
        pyfuncitem.stash[OUTCOME_KEY].result()
        return True
    return None


def _get_params(item):
    return item.callspec.params if hasattr(item, "callspec") else {}


def _get_required_fixtures(item):
    return inspect.signature(item.obj).parameters.keys() - _get_params(item).keys()
