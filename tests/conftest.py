"""Shared fixtures, including the local Spark session and test data directories."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ingot import Warehouse, build_session
from ingot.sources.storage import Storage
from tests.samples import generate_edge_case_datasets, write_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "3",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.driver.memory": "4g",
        # Tests run thousands of tiny jobs, for which the optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return Parquet data directories: realistic data at three scale factors, edge cases and empty datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    data_root = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(data_root / "sf0.001"),
        "medium": str(data_root / "sf0.01"),
        "large": str(data_root / "sf0.1"),
        "awkward": write_datasets(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_datasets()
        ),
        "empty": write_datasets(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session configs for the duration of a test."""
    original_values = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def run_with_stops(monkeypatch):
    """Retry a job with injected commit failures until it succeeds, and return the writes that failed.

    The first write for each table and set of cursor names fails after its data is on disk but before the commit.
    """
    original_create_text = Storage.create_text
    failed_writes = set()

    def create_text_or_fail(storage: Storage, name: str, text: str) -> None:
        write_key = (storage.uri().rstrip("/"), *sorted(json.loads(text)["cursors"]))
        if write_key not in failed_writes:
            failed_writes.add(write_key)
            raise InterruptedError("stopped by the test")
        original_create_text(storage, name, text)

    def run_with_retries(job: Callable[[], object]) -> set:
        with monkeypatch.context() as patch:
            patch.setattr(Storage, "create_text", create_text_or_fail)
            while True:
                try:
                    job()
                    return failed_writes
                except (InterruptedError, StreamingQueryException) as error:
                    if "stopped by the test" not in str(error):
                        raise

    return run_with_retries
