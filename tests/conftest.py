"""Fixtures shared by all tests."""

import os

import pytest

from hazeline.session import build_session
from hazeline.sources.lake import Lake
from tests.awkward_network import generate_edge_case_tables
from tests.support import append_input_file


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "2",
            # Use a zone with DST and a half-hour offset to verify that results are time zone independent.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "4g",
            # Test inputs are too small to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC -XX:+UseTransparentHugePages"
            ),
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Share the codegen cache across all queries and streams.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            # Hadoop spawns a process for every local file it accesses, so minimise sidecar files.
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    for table_name, rows in generate_edge_case_tables(seed=1).items():
        append_input_file(data_dir, table_name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in generate_edge_case_tables(seed=1):
        append_input_file(data_dir, table_name, [])
    return str(data_dir)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))
