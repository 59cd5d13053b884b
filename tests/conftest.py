"""Shared fixtures for a small Spark session and the test data directories."""

import os
import random
import string
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.ml.classification import LogisticRegression

from askonce.session import get_session
from tests.awkward import write_edge_case_tables
from tests.support import CallLog, make_log_row, settings_changed, write_tables

# The tests are too short to benefit from the optimizing JIT compiler or a concurrent GC.
SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "askonce-tests",
        {
            "spark.master": "local[4, 2]",
            "spark.sql.shuffle.partitions": "2",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            # This zone has a DST transition in the recorded period, which must not affect results.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(SHORT_RUN_JVM_OPTIONS),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def finished_cases():
    return {}


@pytest.fixture
def side_by_side(request, spark, finished_cases):
    """Run ``check(session, name)`` concurrently for a test parametrized by ``name``.

    Query planning dominates the runtime of small jobs, so the first case runs all selected cases in
    a thread pool, each in its own session. Each case then reports its own result.
    """

    def run(check):
        test_func = request.function
        if test_func not in finished_cases:
            cases = [
                item for item in request.session.items if item.function is test_func
            ]
            names = [case.callspec.params["name"] for case in cases]
            with ThreadPoolExecutor(4) as pool:
                futures = {
                    name: pool.submit(check, spark.newSession(), name) for name in names
                }
            finished_cases[test_func] = futures
        finished_cases[test_func][request.node.callspec.params["name"]].result()

    return run


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that small inputs use the salted and split plans."""
    with settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def scales():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(scales):
    return f"{scales}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(scales):
    return f"{scales}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(scales):
    return f"{scales}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def calls(tmp_path_factory):
    return CallLog(tmp_path_factory.mktemp("calls"))


@pytest.fixture
def wordy_log(monkeypatch):
    """Return a synthetic cache log with too many title terms to collect the gradient every step."""

    def fail_on_fit(*_):
        raise AssertionError("The gradient of a large model is collected at every step")

    monkeypatch.setattr(LogisticRegression, "fit", fail_on_fit)
    rng, log_rows = random.Random(0), []
    for seq in range(1200):
        prefix, level = [("Intern", 1), ("Junior", 2)][seq % 2]
        title = (
            f"{prefix} {''.join(rng.choices(string.ascii_lowercase, k=12 + seq % 5))}"
        )
        log_rows.append(
            make_log_row(seq, f"A_{title}", level if seq % 19 else 3, title=title)
        )
    return log_rows
