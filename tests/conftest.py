"""Shared fixtures for the Spark session and the input directories."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path
from threading import Event

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from firstlight.session import build_session
from tests.support.tables import EdgeCaseFleet, write_inputs


@pytest.fixture(scope="session")
def shuffle_dir(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("shuffles")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, shuffle_dir) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # The JVM's optimizing JIT compiler isn't worth its overhead on tiny inputs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        # Results must not depend on the time zone, so use one with a large UTC offset.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.local.dir": str(shuffle_dir),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    # This variable would override `spark.local.dir` and hide the shuffle files from `shuffled_bytes`.
    os.environ.pop("SPARK_LOCAL_DIRS", None)
    with build_session("firstlight tests", settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def shuffled_bytes(shuffle_dir, configure) -> Callable[[Callable[[], object]], int]:
    """Return a function that measures an action's shuffle write bytes, with auto-broadcast disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in shuffle_dir.rglob("shuffle_*.data"):
            # Spark can delete the files of a completed shuffle at any time.
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    def measure(action: Callable[[], object]) -> int:
        baseline = get_file_sizes()
        observed = {}
        done = Event()

        def poll_file_sizes() -> None:
            while not done.wait(0.05):
                observed.update(get_file_sizes())

        with ThreadPoolExecutor(1) as pool:
            pool.submit(poll_file_sizes)
            try:
                action()
            finally:
                done.set()
        return sum(
            size
            for file, size in (observed | get_file_sizes()).items()
            if file not in baseline
        )

    return measure


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[Callable[[Callable, str], pa.Table]]:
    """Yield a function that returns the result of `job` on the directory fixture named by `inputs`.

    Jobs are mostly idle on tiny inputs, so all jobs for a module's selected tests run concurrently.
    """
    cases = [
        (item.callspec.params["job"], item.callspec.params["inputs"])
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]

    def run_job(job: Callable, data_dir: str) -> pa.Table:
        return job(spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    futures = {
        (job, inputs): pool.submit(run_job, job, request.getfixturevalue(inputs))
        for job, inputs in dict.fromkeys(cases)
    }
    yield lambda job, inputs: futures[job, inputs].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def fleet() -> EdgeCaseFleet:
    return EdgeCaseFleet()


@pytest.fixture(scope="session")
def awkward_dir(fleet, tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), **fleet.tables)


@pytest.fixture(scope="session")
def few_days_dir(tmp_path_factory) -> str:
    """Return an input directory spanning four calendar days, with no reports on the third."""
    tables = EdgeCaseFleet(1, 400, ["2017-02-07", "2017-02-08", "2017-02-10"]).tables
    return write_inputs(tmp_path_factory.mktemp("few-days"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))
