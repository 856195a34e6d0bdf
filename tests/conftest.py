"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark import SparkConf
from pyspark.sql import SparkSession

from cartloom.session import build_session
from tests import datasets

# Disable Hypothesis timing checks, since Spark's load makes example timings unreliable.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")

# Tests run thousands of tiny stages, so the JVM's optimising compiler costs more than it saves.
_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"


def start_test_session(checkpoint_dir: Path) -> SparkSession:
    """Start a local session in a daylight saving time zone, which must not affect any result.

    Failed tasks are retried, as they would be on a cluster.
    """
    spark = build_session(
        "cartloom-tests",
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.warehouse.dir": str(checkpoint_dir / "catalog"),
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        },
    )
    if not SparkConf().contains("spark.checkpoint.dir"):
        spark.sparkContext.setCheckpointDir(str(checkpoint_dir))
    spark.sparkContext.setLogLevel("OFF")
    return spark


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = start_test_session(tmp_path_factory.mktemp("checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of sf0.001 with edge cases and skewed order and customer keys."""
    return datasets.write_edge_case_extracts(
        data_root / "sf0.001", tmp_path_factory.mktemp("awkward")
    )
