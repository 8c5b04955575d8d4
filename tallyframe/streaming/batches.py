"""Helpers for ``foreachBatch`` streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def checkpoint_of(output: str) -> str:
    """Return the checkpoint path, kept under ``output`` because the two share batch ids."""
    return f"{output}/_checkpoint"


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, batch_id)`` for each micro-batch.

    A failed batch is replayed with the same rows and id.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = stream.writeStream.outputMode(output_mode).trigger(**trigger)
    return (
        writer.option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch)
        .start()
    )


def get_unique_batch_name(batch_df: DataFrame, batch_id: int) -> str:
    """Return a batch name that is unique across queries and stable across replays.

    Must be called from within the ``foreachBatch`` callback.
    """
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}-{batch_id}"
