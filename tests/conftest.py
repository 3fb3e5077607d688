"""Shared fixtures: a small Spark session, sample snapshots and empty workspaces."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stationflow.runtime import CHECKPOINT_DIR_SETTING, build_session
from stationflow.sources import filesystem
from stationflow.sources.dataset import Dataset
from stationflow.sources.workspace import Workspace
from tests.builders import write_snapshot
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session that retries failed tasks once. Its time zone is far from UTC to expose any reliance on it."""
    config = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        CHECKPOINT_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[4,2]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples_if_any() -> Path | None:
    """Return the folder of the sample snapshots sf0.001, sf0.01 and sf0.1, or None if TEST_DATA_DIR is unset."""
    return Path(os.environ["TEST_DATA_DIR"]) if "TEST_DATA_DIR" in os.environ else None


@pytest.fixture(scope="session")
def samples(samples_if_any: Path | None) -> Path:
    return samples_if_any or pytest.fail(
        "Set TEST_DATA_DIR to the folder of the sample snapshots."
    )


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> Workspace:
    return Workspace(spark, str(tmp_path))


@pytest.fixture(scope="session")
def odd_snapshot(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_values = {}

    def set_config(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_config
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def stop_before_commit(monkeypatch: pytest.MonkeyPatch) -> Callable[[Dataset], None]:
    """Return a function that makes a dataset's next write fail with its files written but not committed."""
    create_marker = filesystem.create_marker
    datasets_to_fail = []

    def create_marker_or_fail(spark: SparkSession, path: str) -> None:
        if datasets_to_fail and path.startswith(f"{datasets_to_fail[0].root}/"):
            raise InterruptedError(f"stopped at {datasets_to_fail.pop().root}")
        create_marker(spark, path)

    monkeypatch.setattr(filesystem, "create_marker", create_marker_or_fail)
    return datasets_to_fail.append
