"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from freightlake.operators.skew import MIN_SLICE_SETTING
from freightlake.plans.lakehouse import Lakehouse
from freightlake.runtime.scratch import CHECKPOINT_SETTING, scratch_scope
from freightlake.runtime.session import settings
from tests import builders

# The tests run thousands of tiny jobs, so job startup overhead dominates the runtime.
LOW_OVERHEAD_CONF = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create the shared SparkSession, with an unusual time zone to catch non-UTC computations."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.driver.memory", "4g")
        .config(map=LOW_OVERHEAD_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(autouse=True)
def free_scratch_space():
    with scratch_scope():
        yield


@pytest.fixture(scope="session")
def supplied_data():
    """Return a function that maps a scale factor to its data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    root = Path(os.environ["TEST_DATA_DIR"])
    return lambda scale: str(root / f"sf{scale}")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """Return a directory of edge-case data with many nulls, ties, duplicates and hot keys."""
    return builders.write_data_folder(
        tmp_path_factory.mktemp("odd"), **builders.make_edge_case_tables()
    )


@pytest.fixture
def tiny_slices(spark):
    """Lower the skew threshold so a dozen rows make a hot key, and disable auto-broadcast joins."""
    with settings(
        spark, {MIN_SLICE_SETTING: "3", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture(params=["whole groups", "sliced groups"])
def any_slices(request):
    """Run a test twice: with default settings and with skew handling forced."""
    if request.param == "sliced groups":
        request.getfixturevalue("tiny_slices")


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "lake"))
