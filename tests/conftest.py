import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import suppress
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.classic.dataframe import DataFrame

from fleetpulse.session import create_local_session
from tests.builders import write_tables
from tests.comparison import assert_scalable, get_live_shuffle_ids
from tests.messy_fleet import generate_messy_tables

# A single Spark test on tiny tables leaves most cores idle, so tests that use only these fixtures run concurrently.
SHARED_FIXTURES = {
    "spark",
    "small_dir",
    "medium_dir",
    "messy",
    "messy_dir",
    "empty_dir",
    "land",
    "tmp_path_factory",
}
FOLDER_FIXTURES = {"tmp_path", "out"}
MAX_CONCURRENT_TESTS = 6


def _get_parameters(case: pytest.Function) -> dict:
    return case.callspec.params if hasattr(case, "callspec") else {}


def _get_fixture_names(case: pytest.Function) -> set[str]:
    return (
        inspect.signature(case.function).parameters.keys()
        - _get_parameters(case).keys()
    )


def _is_independent(case: pytest.Function) -> bool:
    return {"spark"} <= _get_fixture_names(case) <= SHARED_FIXTURES | FOLDER_FIXTURES


def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    """Run tests that patch, change settings or capture output serially, after the concurrent tests."""
    items.sort(key=lambda case: not _is_independent(case))


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    if not _is_independent(pyfuncitem):
        return None
    pyfuncitem.funcargs["request"].getfixturevalue("started_tests")[
        pyfuncitem.nodeid
    ].result()
    return True


@pytest.fixture(scope="session")
def started_tests(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Submit all selected independent tests to a thread pool and yield their futures, keyed by node id."""

    def build_test_kwargs(case: pytest.Function) -> dict:
        folder = tmp_path_factory.mktemp("case")
        per_test_fixtures = {"tmp_path": folder, "out": str(folder / "output")}
        return {
            name: per_test_fixtures.get(name) or request.getfixturevalue(name)
            for name in _get_fixture_names(case)
        } | _get_parameters(case)

    set_active_session = partial(
        spark._jvm.SparkSession.setActiveSession, spark._jsparkSession
    )
    pool = ThreadPoolExecutor(MAX_CONCURRENT_TESTS, initializer=set_active_session)
    futures = {}
    for case in filter(_is_independent, request.session.items):
        with suppress(pytest.skip.Exception):
            futures[case.nodeid] = pool.submit(case.function, **build_test_kwargs(case))
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving time, which must not affect any result."""
    options = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "3",
    }
    session = create_local_session(
        cores=MAX_CONCURRENT_TESTS, memory="4g", options=options
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", autouse=True)
def scalable_plans(request):
    """Check every plan as it is checkpointed or written, since data that is read back loses its original plan."""

    def with_plan_check(action):
        def wrapper(df, *args):
            assert_scalable(df)
            return action(df, *args)

        return wrapper

    patch = pytest.MonkeyPatch()
    request.addfinalizer(patch.undo)
    patch.setattr(DataFrame, "checkpoint", with_plan_check(DataFrame.checkpoint))
    patch.setattr(DataFrame, "write", property(with_plan_check(DataFrame.write.fget)))


@pytest.fixture
def shuffles_at_checkpoints(spark, monkeypatch) -> list[set[str]]:
    """Record the live shuffle ids before each checkpoint. DataFrames are retained so garbage collection frees none."""
    snapshots = []
    retained_dfs = []
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_spy(df, *args):
        snapshots.append(get_live_shuffle_ids(spark))
        retained_dfs.append(df)
        return original_checkpoint(df, *args)

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_spy)
    return snapshots


@pytest.fixture
def scanned_paths(monkeypatch) -> list[str]:
    """Record the paths passed to Spark's file source."""
    recorded_paths = []

    def make_spy(read_method):
        return lambda reader, *paths: recorded_paths.extend(
            map(str, paths)
        ) or read_method(reader, *paths)

    for name in ("load", "parquet"):
        monkeypatch.setattr(
            DataFrameReader, name, make_spy(getattr(DataFrameReader, name))
        )
    return recorded_paths


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(f"Set TEST_DATA_DIR to the folder that holds {name}.")
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def messy() -> dict[str, list[dict]]:
    return generate_messy_tables(seed=7)


@pytest.fixture(scope="session")
def messy_dir(messy, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **messy)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def land(tmp_path_factory):
    """Return a function that writes rows as landed tables in a new folder and returns its path."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("landed"), **tables)


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for one test."""
    overridden_keys = []

    def apply_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            overridden_keys.append(f"spark.sql.{name}")
            spark.conf.set(overridden_keys[-1], value)

    yield apply_settings
    for name in overridden_keys:
        spark.conf.unset(name)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "output")
