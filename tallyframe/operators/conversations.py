"""Sessionize each hub's chat messages into conversations using an inactivity gap.

Time is bucketed into slots as long as the gap. Messages in a slot always belong to the same
conversation, so they are pre-aggregated and windows run over slots, regardless of message volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lag,
    lit,
    zeroifnull,
)

from tallyframe.cluster import materialize
from tallyframe.functions.clock import micros_between
from tallyframe.functions.text import null_to_empty
from tallyframe.operators.delivery import compute_inbox_totals_with_hub
from tallyframe.operators.messages import get_relayed_messages

_CONVERSATION_KEY = ["hub_id", "number"]


def sessionize_messages(
    messages: DataFrame, sessions: DataFrame, gap_minutes: int = 30
) -> DataFrame:
    """Group each hub's relayed messages into conversations with no gap over ``gap_minutes``.

    Returns ``(hub_id, started_at, ended_at, n_messages, n_senders)`` plus the number of sessions
    that received all of the messages (``whole_sessions``) or only some (``partial_sessions``).
    """

    def slot_index(timestamp_col: str) -> Column:
        micros = micros_between(expr("TIMESTAMP_NTZ '0001-01-01'"), col(timestamp_col))
        return call_function("div", micros, lit(gap_minutes * 60_000_000))

    sender_stats = materialize(
        get_relayed_messages(messages, "sender")
        .groupBy(
            "hub_id",
            slot_index("sent_at").alias("slot"),
            null_to_empty(col("sender")).alias("sender"),
        )
        .agg(
            F.min("sent_at").alias("first"),
            F.max("sent_at").alias("last"),
            count("*").alias("n"),
        )
    )
    slots = materialize(_assign_slots_to_conversations(sender_stats, gap_minutes))
    conversation_stats = (
        sender_stats.join(slots, ["hub_id", "slot"])
        .groupBy(*_CONVERSATION_KEY, "started_at", "ended_at")
        .agg(
            F.sum("n").alias("n_messages"), count_distinct("sender").alias("n_senders")
        )
    )

    # A session overlaps consecutive conversations; only the first and last can be partial.
    inboxes = compute_inbox_totals_with_hub(messages, sessions).filter("n_messages > 0")
    session_starts = inboxes.withColumn("slot", slot_index("first_at")).join(
        slots, ["hub_id", "slot"]
    )
    session_starts = session_starts.selectExpr(
        "hub_id",
        "last_at",
        "number AS first",
        "number + int(first_at > started_at) AS first_whole",
    )
    session_ranges = session_starts.withColumn("slot", slot_index("last_at")).join(
        slots, ["hub_id", "slot"]
    )
    whole_end_exclusive = "greatest(first_whole, number + int(last_at = ended_at))"
    stack_args = f"first, 1, 0, number + 1, -1, 0, first_whole, 0, 1, {whole_end_exclusive}, 0, -1"
    deltas = (
        session_ranges.selectExpr(
            "hub_id", f"stack(4, {stack_args}) AS (number, touching, whole)"
        )
        .groupBy(*_CONVERSATION_KEY)
        .agg(F.sum("touching").alias("touching"), F.sum("whole").alias("whole"))
    )
    running_window = Window.partitionBy("hub_id").orderBy("number")
    n_overlapping, n_whole = (
        F.sum(zeroifnull(name)).over(running_window) for name in ("touching", "whole")
    )
    return (
        conversation_stats.join(deltas, _CONVERSATION_KEY, "left")
        .withColumns(
            {"whole_sessions": n_whole, "partial_sessions": n_overlapping - n_whole}
        )
        .drop("number", "touching", "whole")
    )


def _assign_slots_to_conversations(
    sender_stats: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return each ``(hub_id, slot)`` with its conversation's ``number``, start and end."""
    slot_window = Window.partitionBy("hub_id").orderBy("slot")
    conversation_window = Window.partitionBy(_CONVERSATION_KEY)
    max_gap = expr(f"INTERVAL {gap_minutes} MINUTES")
    starts_conversation = coalesce(
        col("first") > lag("last").over(slot_window) + max_gap, lit(True)
    )
    return (
        sender_stats.groupBy("hub_id", "slot")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("number", F.sum(starts_conversation.cast("int")).over(slot_window))
        .withColumns(
            {
                "started_at": F.min("first").over(conversation_window),
                "ended_at": F.max("last").over(conversation_window),
            }
        )
        .drop("first", "last")
    )
