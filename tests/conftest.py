"""Shared fixtures: one local Spark session and the folder of sample tables.

The sample tables live in a folder named by the TEST_DATA_DIR environment
variable, which holds one sub-folder per scale (sf0.001, sf0.01, sf0.1) and
a small ``odd`` copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from storepulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[*]", app_name="storepulse-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    return os.path.join(data_dir, "odd")


def values(df, column: str) -> list:
    return [r[0] for r in df.select(column).collect()]
