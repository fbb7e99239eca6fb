import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests import awkward_data

# The tests run thousands of tiny jobs, too short to benefit from the JVM's optimising compiler.
_QUICK_START_JVM = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages"
)
_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a SparkSession configured to expose bugs that small datasets would otherwise hide.

    The session time zone has a DST gap within the test data's time range, and partition coalescing
    is disabled so that small shuffles still produce multiple partitions.
    """
    session = (
        SparkSession.builder.master("local[8]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _QUICK_START_JVM)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small tables with malformed values, ties, duplicates and hot keys."""
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_data.write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def folders(small_dir, data_dir, awkward_dir) -> dict[str, str]:
    return {"small": small_dir, "data": data_dir, "awkward": awkward_dir}


@pytest.fixture(scope="module", autouse=True)
def concurrent_tests(request, tmp_path_factory) -> None:
    """Run the module's ``concurrent`` tests in a thread pool, as one test leaves most cores idle.

    These tests may use ``tmp_path`` and fixtures with module scope or wider. They must not patch
    anything or change configuration.
    """

    def resolve_argument(test: pytest.Function, name: str):
        params = test.callspec.params if hasattr(test, "callspec") else {}
        if name == "tmp_path":
            return tmp_path_factory.mktemp("test")
        return params[name] if name in params else request.getfixturevalue(name)

    with ThreadPoolExecutor(6) as pool:
        for test in request.session.items:
            if test.module is request.module and test.get_closest_marker("concurrent"):
                arg_names = inspect.signature(test.obj).parameters
                test.stash[_FUTURE_KEY] = pool.submit(
                    test.obj, *(resolve_argument(test, n) for n in arg_names)
                )


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Report a concurrent test's stored result instead of running it again."""
    if _FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True
