"""Operators for chat messages, which may contain duplicates.

Inputs have the schema ``(msg_id, hub_id, sent_at, sender, message)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    octet_length,
    struct,
    when,
)

from tallyframe.functions.clock import hour_start
from tallyframe.functions.text import format_chat_line, is_blank, null_to_empty
from tallyframe.operators.keyed import deduplicate
from tallyframe.operators.running import RangePartitioner, add_row_numbers


def drop_blank(df: DataFrame, column: str = "message") -> DataFrame:
    """Drop rows whose text is null, empty or only whitespace, without trimming the rest."""
    return df.filter(~is_blank(col(column)))


def format_messages(messages: DataFrame) -> DataFrame:
    """Add ``line``, the formatted text that clients display."""
    return messages.withColumn("line", format_chat_line(col("sender"), col("message")))


def get_relayed_messages(messages: DataFrame, *payload_columns: str) -> DataFrame:
    """Return ``(msg_id, hub_id, sent_at, *payload_columns)`` once per message a hub relays.

    Payload columns may include ``line`` and its size, ``n_bytes``. Deduplication runs after
    the projection, so message text is shuffled only when the caller requests it.
    """
    lines = format_messages(drop_blank(messages)).withColumn(
        "n_bytes", octet_length("line")
    )
    return deduplicate(
        lines.select("msg_id", "hub_id", "sent_at", *payload_columns), ["msg_id"]
    )


def build_transcript(messages: DataFrame) -> DataFrame:
    """Return each hub's relayed lines, numbered by ``seq`` in the order sent."""
    order_by = ["sent_at", "msg_id"]
    partitioner = RangePartitioner.sample(messages, ["hub_id", *order_by])
    numbered = add_row_numbers(
        get_relayed_messages(messages, "line"), ["hub_id"], order_by, "seq", partitioner
    )
    return numbered.select("msg_id", "hub_id", "sent_at", "seq", "line")


def compute_hourly_traffic(messages: DataFrame) -> DataFrame:
    """Return ``(hub_id, hour_start, n_kept, n_blank, n_senders)`` for batch or streaming input.

    Each message emits an event for its ID and, unless blank, one for its sender. Deduplicating
    and counting these events avoids collecting a sender set that would grow with the hub's size.
    """

    def build_event(kind: str, subject_column: str) -> Column:
        return struct(
            lit(kind).alias("kind"), null_to_empty(col(subject_column)).alias("subject")
        )

    event_array = when(
        is_blank(col("message")), array(build_event("blank", "msg_id"))
    ).otherwise(array(build_event("kept", "msg_id"), build_event("sender", "sender")))
    hour = hour_start(col("sent_at")).alias("hour_start")
    events = messages.select("hub_id", hour, inline(event_array))
    return (
        deduplicate(events, events.columns)
        .groupBy("hub_id", "hour_start")
        .agg(
            count_if(col("kind") == "kept").alias("n_kept"),
            count_if(col("kind") == "blank").alias("n_blank"),
            count_if(col("kind") == "sender").alias("n_senders"),
        )
    )
