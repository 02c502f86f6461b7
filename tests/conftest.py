from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.making import write_tables
from tests.random_shop import generate_random_shop
from tillhouse import build_session

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a time zone with daylight saving time; results must not depend on it.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # The tests run thousands of tiny writes; these settings reduce the per-write overhead.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.buffer.pageSize": "2m",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> Callable[[str], str]:
    """Return a function that maps a scale factor such as `sf0.001` to its sample data directory."""
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write a small shop dataset with many rows for every edge case and return its directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_random_shop(seed=1))


@pytest.fixture(scope="session")
def folder_of(sample_dir, odd_dir) -> Callable[[str], str]:
    """Return a function that maps a dataset name (`odd` or a scale factor) to its directory."""
    return lambda dataset: odd_dir if dataset == "odd" else sample_dir(dataset)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark config for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings) -> None:
    """Disable partition coalescing and automatic broadcast joins to simulate large inputs."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def started_cases() -> dict:
    return {}


@pytest.fixture
def side_by_side(request, started_cases, tmp_path_factory) -> Callable:
    """Run `case_fn(case_dir, **params)` for a parametrized test and return its result.

    Jobs on small tables spend most of their time waiting, so the first invocation runs all of
    the test's selected cases concurrently.
    """

    def run(case_fn: Callable):
        if request.node not in started_cases:
            test_items = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(6) as pool:
                for item in test_items:
                    case_dir = tmp_path_factory.mktemp("case")
                    started_cases[item] = pool.submit(
                        case_fn, case_dir, **item.callspec.params
                    )
        return started_cases.pop(request.node).result()

    return run
