"""Materialize intermediate tables to shared storage so they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tallyframe.cluster import scratch_dir, scratch_path

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value and restore the original on exit."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def materialize_to_parquet(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back, so it is computed only once."""
    spark = df.sparkSession
    path = path or scratch_path(spark, "table")
    # Upstream shuffle files are not needed once the table is written, so let Spark delete them.
    with override_conf(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        # Most columns are hashes, which do not benefit from dictionary encoding.
        df.write.option("parquet.enable.dictionary", "false").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `materialize_to_parquet` wrapper whose tables are deleted on exit."""
    table_ids = count()
    with scratch_dir(spark, "tables") as temp_dir:
        yield lambda df: materialize_to_parquet(df, f"{temp_dir}/{next(table_ids)}")
