"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os
import threading
from collections.abc import Callable, Iterator
from itertools import takewhile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_warehouse
from tests.warehouse import write_warehouse
from weekledger.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.explainMode": "simple",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Disable the optimising JIT compiler, which does not pay off for thousands of tiny query plans.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        f" -Dderby.stream.error.file={base_dir}/derby.log",
    }
    session = build_session("tests", "local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(configure: Callable[[str, object], None]) -> None:
    """Disable automatic broadcast joins to simulate dimension tables that are too large to broadcast."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def losses(spark):
    """Simulate executor loss by unregistering all shuffle output once after each new shuffle."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    executor_id = spark.conf.get("spark.executor.id")
    lost_shuffle_ids = []
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        while not stop_event.wait(0.01):
            shuffle_ids = tracker.shuffleStatuses().keys().mkString(" ").split()
            latest_id = max(map(int, shuffle_ids), default=-1)
            if latest_id not in lost_shuffle_ids and tracker.getNumAvailableOutputs(
                latest_id
            ):
                tracker.removeOutputsOnExecutor(executor_id)
                lost_shuffle_ids.append(latest_id)

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    yield lost_shuffle_ids
    stop_event.set()
    fault_injector.join()


def _sample_tables_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture
def plans_run(
    spark: SparkSession, configure: Callable[[str, object], None]
) -> Callable[[Callable], list[str]]:
    """Return a helper that calls a function and captures the physical plan of every query it runs."""
    configure("spark.sql.maxMetadataStringLength", 100_000)
    configure("spark.sql.adaptive.enabled", False)
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_queries_newest_first() -> Iterator:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        queries = status_store.executionsList()
        return (queries.apply(i) for i in reversed(range(queries.size())))

    def capture_plans(action: Callable) -> list[str]:
        last_execution_id = next(
            (query.executionId() for query in iter_queries_newest_first()), -1
        )
        action()
        new_queries = takewhile(
            lambda query: query.executionId() > last_execution_id,
            iter_queries_newest_first(),
        )
        return [query.physicalPlanDescription() for query in new_queries]

    return capture_plans


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _sample_tables_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _sample_tables_path("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _sample_tables_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_warehouse(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def varied_tables(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("empty"))
