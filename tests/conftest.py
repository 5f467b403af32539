"""Shared fixtures for the Spark session and the input tables."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from clickmill.operators import joins
from clickmill.session import build_session
from tests.support import get_physical_plan


def _get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # Disable the optimising JIT compiler; its overhead does not pay off for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # As on a cluster, workers cannot import the package from the working directory.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    """Return the path of a dataset with enough rows per label for held-out accuracy to be meaningful."""
    return _get_data_dir("sf0.1")


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Disable broadcast joins and AQE partition coalescing so that small inputs use the large-input code paths."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    monkeypatch.setattr(joins, "MAX_DIMENSION_BYTES", -1)
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that the test writes, including scratch tables."""
    plans = []
    original_init = DataFrameWriter.__init__

    def init_and_capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_and_capture_plan)
    return plans
