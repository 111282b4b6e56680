import os
from pathlib import Path

import pytest

from navflow.operators.skew import ROWS_PER_SHARD_SETTING
from navflow.session import build_session
from navflow.sources.inputs import Inputs
from navflow.sources.warehouse import Warehouse
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with DST and a half-hour offset to catch time-zone-dependent results.
            "spark.sql.session.timeZone": "America/St_Johns",
            # Tuned for running many small jobs.
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    """Return the path to a sample dataset large enough for model evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def make_inputs(spark, tmp_path_factory):
    """Return a factory that writes the given rows as input tables, leaving the others empty."""

    def _make_inputs(**tables):
        return Inputs(spark, write_tables(tmp_path_factory.mktemp("inputs"), tables))

    return _make_inputs


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    """Force large-table query plans by disabling auto-broadcast and lowering the skew threshold."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        ROWS_PER_SHARD_SETTING: "5",
    }
    with settings(spark, overrides):
        yield
