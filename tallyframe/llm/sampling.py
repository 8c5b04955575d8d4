"""Bounded-size sampling of training data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Return up to ``max_rows`` rows with the smallest hashes of the unique key ``key_cols``.

    Rows are pre-filtered to about twice that many, since a limit alone would send ``max_rows`` from
    every partition to a single task.
    """
    key_hash = xxhash64(*key_cols)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash)
        .limit(max_rows)
    )
