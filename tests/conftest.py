"""Shared fixtures: one local Spark session and the test data folders.

The folder holding the sf0.001, sf0.01 and sf0.1 data folders comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))


def _data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    checkpoints = tempfile.mkdtemp(prefix="feedflow-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("feedflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(_data_root() / "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(_data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    path = _data_root() / "odd"
    if not path.exists():
        pytest.skip("no odd data folder next to the scale folders")
    return str(path)


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)
