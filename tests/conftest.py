from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from curbtime.session import build_session
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a Spark session in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(small_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.write_edge_case_copy(
        small_tables, tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_tables(small_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.write_empty_copy(small_tables, tmp_path_factory.mktemp("empty"))
