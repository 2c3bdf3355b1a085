from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from siltline import build_session
from siltline.operators import skew
from tests.odd_feeds import write_edge_case_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a Spark session in a non-UTC time zone, since results must not depend on the session time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.checkpoint.dir": str(tmp_dir / "scratch"),
    }
    session = build_session("siltline-tests", master="local[4]", settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_feeds(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def large_feeds(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_feeds(data_root, tmp_path_factory) -> str:
    """Return the path to captured feeds with edge-case messages added."""
    return write_edge_case_feeds(data_root / "sf0.01", tmp_path_factory.mktemp("odd"))


@pytest.fixture
def database() -> str:
    """Return a database name unique to this test."""
    return f"test_{uuid.uuid4().hex[:8]}"


@pytest.fixture
def always_probe(monkeypatch) -> None:
    """Force hot key detection regardless of input size."""
    monkeypatch.setattr(skew, "ROWS_FOR_ONE_TASK", 0)
