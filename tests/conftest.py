import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.session import build_session
from tests import odd_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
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


@pytest.fixture(scope="session")
def outcomes():
    return {}


@pytest.fixture
def concurrently(request, outcomes):
    """Run a check with this test's parameters.

    On small data, Spark spends most of its time planning and waiting. The first parametrized case therefore
    runs all selected cases of the test in a thread pool, and each case then reports its own outcome.
    """

    def run_check(check):
        if request.node not in outcomes:
            with ThreadPoolExecutor(6) as pool:
                for item in request.session.items:
                    if item.function is request.function:
                        outcomes[item] = pool.submit(check, **item.callspec.params)
        outcomes[request.node].result()

    return run_check


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_exports.write(tmp_path_factory.mktemp("odd"), rows=400)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_exports.write(tmp_path_factory.mktemp("empty"), rows=0)
