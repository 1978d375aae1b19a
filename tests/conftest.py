"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from fleetlens.session import build_session
from fleetlens.sources.schemas import SCHEMAS
from fleetlens.sources.warehouse import StoredTable, Warehouse
from tests.awkward import generate_edge_case_tables
from tests.builders import InputDataDir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Results are in UTC, so a time zone with an unusual offset must not affect them.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dirs(spark, data_root, tmp_path_factory) -> dict[str, str]:
    """Return paths to the realistic, edge-case and empty datasets, each containing all tables."""
    edge_case_dir, empty_dir = (
        InputDataDir(tmp_path_factory.mktemp(name)) for name in ("awkward", "empty")
    )
    edge_case_dir.add(**generate_edge_case_tables())
    empty_dir.add(**{name: [] for name in SCHEMAS})
    return {
        "realistic": str(data_root / "sf0.01"),
        "awkward": edge_case_dir.path,
        "empty": empty_dir.path,
    }


@pytest.fixture(params=["realistic", "awkward"])
def data_dir(request, data_dirs) -> str:
    """Parametrize a test over the non-empty datasets."""
    return data_dirs[request.param]


@pytest.fixture
def data(spark, tmp_path) -> InputDataDir:
    """Return a fresh input directory for test-specific rows."""
    return InputDataDir(tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def warehouse(spark, output_dir) -> Warehouse:
    """Return a warehouse rooted at `output_dir`."""
    return Warehouse(spark, output_dir)


@pytest.fixture
def settings(spark):
    """Yield a function that sets Spark session configs for the duration of the test."""
    modified_keys = []

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            modified_keys.append(key)
            spark.conf.set(key, value)

    yield set_conf
    for key in modified_keys:
        spark.conf.unset(key)


@pytest.fixture
def stop_at_write(monkeypatch):
    """Return a context manager that simulates a job crash by failing the n-th table write.

    The failure occurs after the files are staged on disk. With `committed`, it occurs after they
    are also published to readers.
    """

    @contextmanager
    def inject_write_failure(n: int, committed: bool = False):
        original_publish = StoredTable._publish
        call_counter = count(1)

        def publish_or_fail(table: StoredTable, staged) -> None:
            should_fail = next(call_counter) == n
            if committed or not should_fail:
                original_publish(table, staged)
            if should_fail:
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(StoredTable, "_publish", publish_or_fail)
            yield

    return inject_write_failure
