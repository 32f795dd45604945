"""Shared fixtures: the Spark session and the source directories for end-to-end job tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import league
from tests.brute_force import Matrix


def pytest_addoption(parser):
    parser.addoption(
        "--sources",
        action="append",
        help="check whole jobs on this folder of TEST_DATA_DIR instead",
    )


def pytest_generate_tests(metafunc):
    if "source_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--sources", None) or [
            "sf0.001",
            "made-up",
        ]
        metafunc.parametrize(
            "source_dir", dataset_names, indirect=True, scope="session"
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a time zone with DST and a large UTC offset to expose time-zone-dependent results.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def made_up_dir(tmp_path_factory):
    """Write a small synthetic league dataset covering the edge cases and return its directory."""
    return league.write_sources(
        tmp_path_factory.mktemp("made-up"), **league.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def source_dir(request):
    if request.param == "made-up":
        return request.getfixturevalue("made_up_dir")
    return str(Path(os.environ["TEST_DATA_DIR"], request.param))


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Simulate large inputs by disabling automatic broadcast joins and partition coalescing, and shrinking Arrow batches."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")


@pytest.fixture(scope="session")
def matrix(source_dir):
    """Return the NumPy training matrix for ``source_dir``, with its brute-force reference models."""
    return Matrix(source_dir)
