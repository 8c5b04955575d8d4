"""Cluster utilities: Spark session setup, parallelism and the shared scratch directory."""

from __future__ import annotations

import re
import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tallyframe import folders

SMALL_TABLE_ROWS = "spark.tallyframe.smallTableRows"

_STARTUP_CONFIG = {
    # Streams checkpoint intermediate results every micro-batch; let Spark clean up unused ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every expression costs a dozen calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # CLI jobs run without the Spark UI; the event log has the same metrics.
    "spark.ui.enabled": "false",
}
_DEFAULT_CONFIG = {
    # Vocabularies and seen ids never expire, so keep state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def create_spark_session(app_name: str) -> SparkSession:
    """Get or create a session configured for the CLI. The library itself works with any session."""
    spark = (
        SparkSession.builder.appName(app_name).config(map=_STARTUP_CONFIG).getOrCreate()
    )
    for key, value in _DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_small_table_threshold(spark: SparkSession) -> int:
    """Return the maximum row count at which a table may be broadcast or processed unsplit."""
    return int(spark.conf.get(SMALL_TABLE_ROWS, "200000"))


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the configured shuffle partition count."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_for_compute(df: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Repartition small but compute-heavy rows across the cluster.

    Adaptive query execution sizes partitions by bytes and would coalesce these rows into one;
    it does not override an explicit partition count.
    """
    return df.repartition(max(get_parallelism(df.sparkSession), min_partitions))


def get_shared_dir(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, since its temporary folder is
    visible to all of its tasks.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root is None and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="tallyframe-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory without creating it."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def scratch_dir(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Return a context manager for a temporary directory inside the shared directory."""
    return folders.temporary_dir(spark, get_shared_dir(spark), label)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()
