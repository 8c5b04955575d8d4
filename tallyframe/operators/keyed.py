"""Skew-resistant aggregations, sorts, unions and joins over keyed rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod

from tallyframe.cluster import materialize

_NUM_HASH_BUCKETS = 1 << 21


def sum_by_key(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return ``(key, total)``. Partial aggregation reduces a hot key to one row per task."""
    return df.groupBy(key).agg(F.sum(value_col).alias("total"))


def count_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return ``(key, n)``. In streaming update mode, each micro-batch emits the changed keys."""
    return df.groupBy(key).agg(count("*").alias("n"))


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Sort globally by ``key`` in ascending order. Strings compare by their UTF-8 bytes."""
    return df.orderBy(key)


def union_inputs(*dfs: DataFrame) -> DataFrame:
    """Union the inputs by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, assuming rows with the same key are identical.

    Each task deduplicates before the shuffle, so heavily duplicated rows do not cause skew.
    Spark does this automatically for batch queries, but not for stateful streaming deduplication.
    """
    if not df.isStreaming:
        return df.distinct()
    return deduplicate_locally(df, keys).dropDuplicates(list(keys))


def deduplicate_locally(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key within each Arrow batch, without a shuffle."""
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema)


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-key aggregates onto each row, tolerating skewed join keys.

    Adaptive query execution broadcasts a small summary and otherwise splits skewed partitions.
    Splitting requires both sides to come directly from a shuffle, so the summary is materialized.
    """
    return df.join(materialize(summary), list(keys), how)


def prefilter_by_key_hash(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in ``lookup``, plus some false positives, without shuffling ``df``.

    Keys are compared by hash bucket. There are only `_NUM_HASH_BUCKETS` buckets, so the occupied
    ones are safe to broadcast regardless of the size of ``lookup``.
    """
    bucket = pmod(F.hash(key), lit(_NUM_HASH_BUCKETS)).alias("_slot")
    occupied_buckets = broadcast(lookup.select(bucket).distinct())
    return (
        df.select("*", bucket)
        .join(occupied_buckets, "_slot", "left_semi")
        .drop("_slot")
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key, with a 1-based row number in a new ``place`` column.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles at most
    ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)
