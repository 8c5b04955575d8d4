from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from tallyframe.cluster import SMALL_TABLE_ROWS
from tests import awkward
from tests.helpers import override_spark_conf, write_tables

# Tests run thousands of tiny jobs; these settings reduce the per-job overhead.
SPARK_TEST_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The test data spans a DST transition in this time zone, which must not affect results.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config(map=SPARK_TEST_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.TABLES)


@pytest.fixture
def as_if_large(spark):
    """Force small inputs through the code paths for tables too large to broadcast."""
    with override_spark_conf(
        spark, {SMALL_TABLE_ROWS: 3, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def any_tables(request) -> str:
    """Parametrize over sample and edge-case tables; the latter use the large-table code paths."""
    if request.param == "awkward_tables":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)
