"""Rank rows with a distributed sort and drop rows whose key is unique."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col
from pyspark.sql.types import StructType

from tallyframe.llm.batches import (
    ARROW_BATCH_BYTES,
    to_binary_array,
    lengths_to_offsets,
)
from tallyframe.llm.storage import Materializer, override_conf

# A rank packs a partition id and a row position within it, and stays below 2 ** RANK_BITS.
RANK_BITS = 53
_POSITION_BITS = 32


def rank_duplicate_keys(
    df: DataFrame, keys: Sequence[str], materialize: Materializer
) -> DataFrame:
    """Return rows with duplicate ``keys``, replacing the keys with ``rank`` and ``frequency``.

    ``rank`` increases in key order and is the same for equal keys; ``frequency`` is the row count
    per key. All columns must be integers, and the keys must be non-null.

    Rows are range-partitioned on all columns, so a hot key spreads over as many partitions as it
    needs, and adjacent rows are compared within each partition. Only a partition's first and last
    key can span partitions. These are reconciled with a lookup table of at most two rows per
    partition, which is safe to broadcast.
    """
    payload_df = df.drop(*keys)
    payload_cols = payload_df.columns

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_rank = TaskContext.get().partitionId() << _POSITION_BITS
        row_offset = 0
        for table, is_last in _rebatch_on_key_boundaries(batches, keys):
            key_values = np.stack(
                [table[key].to_numpy() for key in keys], dtype=np.int64
            )
            starts = _run_starts(key_values)
            run_lengths = np.diff(starts, append=len(table))
            is_boundary = (row_offset + starts == 0) | (
                is_last & (starts == starts[-1])
            )
            keep_mask = is_boundary | (run_lengths > 1)
            candidates = table.select(payload_cols).filter(
                keep_mask.repeat(run_lengths)
            )
            starts = starts[keep_mask]
            run_lengths = run_lengths[keep_mask]
            is_boundary = is_boundary[keep_mask]
            # Serialize the key on the first row of each boundary run; leave it empty elsewhere.
            key_lengths = np.zeros(len(candidates), np.int64)
            key_lengths[lengths_to_offsets(run_lengths)[:-1][is_boundary]] = len(keys)
            boundary_keys = to_binary_array(
                key_values[:, starts[is_boundary]].T.flatten(),
                lengths_to_offsets(key_lengths),
            )
            yield from (
                candidates.append_column(
                    "rank", [(base_rank + row_offset + starts).repeat(run_lengths)]
                )
                .append_column("frequency", [run_lengths.repeat(run_lengths)])
                .append_column("border", boundary_keys)
                .to_batches()
            )
            row_offset += len(table)

    rank_schema = StructType.fromDDL("rank long, frequency long, border binary")
    sorted_df = df.repartitionByRange(*keys, *payload_cols).sortWithinPartitions(*keys)
    # Rows are fixed-width, so Spark does not need to recheck the Arrow batch size after each row.
    with override_conf(df.sparkSession, ARROW_BATCH_BYTES, str(2**31 - 1)):
        ranked_df = materialize(
            sorted_df.mapInArrow(
                rank_partition, StructType([*payload_df.schema, *rank_schema])
            )
        )
    boundary_runs = (
        ranked_df.filter(col("border") != b"").select(rank_schema.names).toArrow()
    )
    merged_runs = boundary_runs.group_by("border").aggregate(
        [("rank", "min"), ("frequency", "sum")]
    )
    rank_lookup = (
        boundary_runs.drop_columns("frequency")
        .join(merged_runs, "border")
        .drop_columns("border")
    )
    return (
        ranked_df.join(
            broadcast(df.sparkSession.createDataFrame(rank_lookup)), "rank", "left"
        )
        .select(
            *payload_cols,
            coalesce("rank_min", "rank").alias("rank"),
            coalesce("frequency_sum", "frequency").alias("frequency"),
        )
        .filter("frequency > 1")
    )


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.append(True, (values[:, 1:] != values[:, :-1]).any(axis=0))
    )


def _rebatch_on_key_boundaries(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, bool]]:
    """Regroup sorted batches so that no key spans two tables, yielding ``(table, is_last)``."""
    pending = []
    for batch in batches:
        if last_start := _run_starts(np.stack([batch[key].to_numpy() for key in keys]))[
            -1
        ]:
            yield pa.Table.from_batches(
                [*pending, batch[:last_start]]
            ).combine_chunks(), False
            pending = []
        pending.append(batch[last_start:])
    if pending:
        yield pa.Table.from_batches(pending), True
