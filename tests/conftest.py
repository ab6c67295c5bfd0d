"""Fixtures for the shared Spark session, stored sample tables and generated edge-case tables."""

import os
from pathlib import Path

import pytest

from eventweir.plans.skew import SLICE_ROWS_SETTING
from eventweir.session import build_session, with_settings
from eventweir.streaming.replay import MIN_BATCHES_SETTING
from eventweir.streaming.run import StreamRun
from tests.helpers import LandingFolder
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Tests run many short streams. These settings let them write fewer small files.
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.sql.shuffle.partitions": "2",
        # Results must not depend on the time zone, so use one with a fractional-hour UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # Small Arrow batches make groups span batch boundaries.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        # Some tests lose shuffle output far more often than a cluster would.
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def tiny_slices(spark):
    """Lower the hot-key threshold to a few dozen rows, and replay even small feeds in multiple micro-batches."""
    with with_settings(spark, {SLICE_ROWS_SETTING: "3", MIN_BATCHES_SETTING: "3"}):
        yield


@pytest.fixture
def run(tmp_path):
    return StreamRun(f"{tmp_path}/checkpoint")


@pytest.fixture
def landing(spark, tmp_path):
    return lambda feed: LandingFolder(spark, feed, tmp_path / feed.name)


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def side(tmp_path):
    return f"{tmp_path}/side"
