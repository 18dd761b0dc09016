from __future__ import annotations

import os
from pathlib import Path

import pytest

from carestrata import Warehouse, build_session
from tests.brute_force import BruteForce
from tests.odd_feeds import generate_edge_case_tables
from tests.support import settings_of, write_tables
from tests.workers import run_in_workers

JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC -Xmn400m -XX:MetaspaceSize=1g "
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


def pytest_runtestloop(session):
    return run_in_workers(session)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST and a half-hour offset to catch time-zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "1500m",
        # The C1 JIT compiler and a small, fixed young generation speed up the thousands of tiny test jobs.
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    }
    session = build_session("carestrata-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def interpreted(spark):
    """Disable Spark code generation to speed up jobs that run hundreds of stages over a few rows."""
    with settings_of(
        spark,
        {
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.codegen.factoryMode": "NO_CODEGEN",
        },
    ):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample feeds at each scale."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd() -> BruteForce:
    """Return the expected results for the edge-case feeds, with the input rows in the `tables` attribute."""
    return BruteForce(generate_edge_case_tables())


@pytest.fixture(scope="session")
def odd_dir(odd, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd.tables)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
