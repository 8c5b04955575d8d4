"""Generator-based helpers for exploding numeric ranges and preventing filter pushdown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline_outer,
    least,
    lit,
    sequence,
    struct,
    when,
)

_NUMBERS_PER_ARRAY = 1 << 16


def explode_range(
    df: DataFrame,
    output_col: str,
    start: Column | int,
    stop: Column,
    step: Column | int = 1,
) -> DataFrame:
    """Explode each row over ``range(start, stop, step)``, adding ``output_col`` as a ``bigint``.

    The range is exploded in two stages so that a long one is never held in a single array.
    """
    start, stop, step = (lit(bound).cast("bigint") for bound in (start, stop, step))
    stride = step * _NUMBERS_PER_ARRAY
    chunk_starts = when(start < stop, sequence(start, stop - 1, stride))
    chunk_values = sequence(
        col(output_col), least(col(output_col) + stride, stop) - 1, step
    )
    return df.withColumn(output_col, explode(chunk_starts)).withColumn(
        output_col, explode(chunk_values)
    )


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Return the same rows, but stop Catalyst from inlining costly columns into later filters."""
    return df.select(inline_outer(array(struct("*"))))
