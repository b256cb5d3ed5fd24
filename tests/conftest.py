"""Shared fixtures for the Spark session, test data and storage."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from growthflow.schemas import MESSAGES
from growthflow.session import build_session
from growthflow.sinks.warehouse import Warehouse
from growthflow.streaming.runtime import StreamContext
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.rows import write_data_folder
from tests.support.streams import ParquetStreamSource, RecordingReporter

# Without Hadoop's native library, the default checkpoint writer spawns many subprocesses.
FAST_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session in a DST time zone; results must not depend on the time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    # Tests run each plan once on few rows, so only the JVM's C1 JIT compiler pays off.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        f" -Dderby.stream.error.file={base_dir}/derby.log"
    )
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            **FAST_CHECKPOINT_SETTINGS,
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return data directories by name: three samples, an edge-case dataset and an empty one."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    edge_case_tables = generate_edge_case_tables()
    return {
        "small": str(samples_dir / "sf0.001"),
        "sample": str(samples_dir / "sf0.01"),
        "large": str(samples_dir / "sf0.1"),
        "odd": write_data_folder(tmp_path_factory.mktemp("odd"), **edge_case_tables),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def reports() -> RecordingReporter:
    return RecordingReporter()


@pytest.fixture
def context(warehouse: Warehouse, reports: RecordingReporter) -> StreamContext:
    """Return a context whose jobs process all available data and then stop."""
    return StreamContext.drain(warehouse, reports)


@pytest.fixture
def log(tmp_path: Path) -> ParquetStreamSource:
    """Return an empty message log."""
    return ParquetStreamSource(tmp_path / "messages", MESSAGES)
