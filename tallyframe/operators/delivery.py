"""Match each chat message to the sessions that are active on its hub when it is sent.

A range join on hub and time would compare every message with every session of that hub.
Instead, both are unioned into one timeline per hub, and a session's totals are the difference
between the running totals at its start and end. Totals need no join, and the cost of the feed
is proportional to its output, regardless of session length or hub traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, when, xxhash64

from tallyframe.cluster import materialize
from tallyframe.operators.messages import get_relayed_messages
from tallyframe.operators.presence import (
    find_offline_intervals,
    find_presence_changes,
    filter_nonempty_sessions,
    build_session_deltas,
)
from tallyframe.operators.running import RangePartitioner, add_running_aggregates
from tallyframe.operators.sequences import explode_range

# Interval boundaries sort before messages with the same timestamp, making intervals half-open.
_OPENS, _CLOSES, _MESSAGE = 0, 1, 2
_TIMELINE_ORDER = ("never", "at", "kind", "event_id")
_SESSION_BOUND_COLUMNS = ("connected_at", "disconnected_at")
_MESSAGES_PER_PAGE = 32


def _build_timeline(
    messages: DataFrame, intervals: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Union messages and interval boundaries into one event table, keeping the columns of both."""
    boundaries = expr(
        f"stack(2, {_OPENS}, {start_col}, {_CLOSES}, {end_col}) AS (kind, at)"
    )
    interval_events = intervals.select(
        "*", xxhash64(*intervals.columns).alias("event_id"), boundaries
    )
    message_events = messages.withColumnsRenamed(
        {"sent_at": "at", "msg_id": "event_id"}
    )
    events = message_events.withColumn("kind", lit(_MESSAGE)).unionByName(
        interval_events, allowMissingColumns=True
    )
    return events.withColumn("never", col("at").isNull())


def _sample_timeline_ranges(
    messages: DataFrame, sessions: DataFrame
) -> RangePartitioner:
    timeline = _build_timeline(
        messages, _select_session_intervals(sessions), *_SESSION_BOUND_COLUMNS
    )
    return RangePartitioner.sample(timeline, ["hub_id", *_TIMELINE_ORDER])


def _select_session_intervals(sessions: DataFrame, *extra_cols: str) -> DataFrame:
    return sessions.select("hub_id", "session_id", *_SESSION_BOUND_COLUMNS, *extra_cols)


def _value_at_event(kind: int, column: str) -> Column:
    """Aggregate an interval's two boundary events to the value of ``column`` at event ``kind``."""
    return F.max(when(col("kind") == kind, col(column)))


def _total_at_event(kind: int, column: str) -> Column:
    return coalesce(_value_at_event(kind, column), lit(0))


def _total_in_interval(column: str) -> Column:
    delta = _total_at_event(_CLOSES, column) - _total_at_event(_OPENS, column)
    return greatest(delta, lit(0)).alias(column)


def _is_message() -> Column:
    return col("kind") == _MESSAGE


def fan_out(
    messages: DataFrame, sessions: DataFrame, ranges: RangePartitioner | None = None
) -> DataFrame:
    """Return one row per delivery: the message columns, ``session_id``, ``client_id`` and ``seq``.

    ``msg_id`` must be unique. ``seq`` is the message's position within the session.
    Messages are numbered per hub, so each session maps to a range of message numbers.
    The range join is bucketed into fixed-size pages of those numbers.
    """
    intervals = _select_session_intervals(
        filter_nonempty_sessions(sessions), "client_id"
    )
    events = materialize(
        add_running_aggregates(
            _build_timeline(messages, intervals, *_SESSION_BOUND_COLUMNS).drop(
                *_SESSION_BOUND_COLUMNS
            ),
            ["hub_id"],
            _TIMELINE_ORDER,
            before={"number": (F.sum, _is_message().cast("int"))},
            ranges=(
                _sample_timeline_ranges(messages, sessions)
                if ranges is None
                else ranges
            ),
        ).fillna(0, ["number"])
    )
    numbered_messages = (
        events.filter(_is_message())
        .withColumnsRenamed({"at": "sent_at", "event_id": "msg_id"})
        .select(*messages.columns, "number", _page_index("number").alias("page"))
    )
    session_ranges = (
        events.filter(~_is_message())
        .groupBy("hub_id", "session_id", "client_id")
        .agg(
            _value_at_event(_OPENS, "number").alias("first"),
            (_value_at_event(_CLOSES, "number") - 1).alias("last"),
        )
        .filter("first <= last")
    )
    session_pages = explode_range(
        session_ranges, "page", _page_index("first"), _page_index("last") + 1
    )
    # Size estimates ignore the explode, so force a sort-merge join to prevent a broadcast.
    return (
        numbered_messages.join(session_pages.hint("merge"), ["hub_id", "page"])
        .filter(col("number").between(col("first"), col("last")))
        .select(
            *messages.columns,
            "session_id",
            "client_id",
            expr("number - first + 1 AS seq"),
        )
    )


def _page_index(number_col: str) -> Column:
    return expr(f"{number_col} div {_MESSAGES_PER_PAGE}")


def build_message_feed(messages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each session's sequenced feed as ``(session_id, msg_id, client_id, seq, line)``."""
    deliveries = fan_out(
        get_relayed_messages(messages, "line"),
        sessions,
        _sample_timeline_ranges(messages, sessions),
    )
    return deliveries.select("session_id", "msg_id", "client_id", "seq", "line")


def compute_inbox_totals(messages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return ``(session_id, n_messages, n_bytes, first_at, last_at)`` for every session."""
    return compute_inbox_totals_with_hub(messages, sessions).drop("hub_id")


def compute_inbox_totals_with_hub(
    messages: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return the output of `compute_inbox_totals` with each session's ``hub_id``."""
    sent_at = when(_is_message(), col("at"))
    events = add_running_aggregates(
        _build_timeline(
            get_relayed_messages(messages, "n_bytes"),
            _select_session_intervals(sessions),
            *_SESSION_BOUND_COLUMNS,
        ),
        ["hub_id"],
        _TIMELINE_ORDER,
        before={
            "n_messages": (F.sum, _is_message().cast("int")),
            "n_bytes": (F.sum, col("n_bytes")),
            "previous_at": (F.max, sent_at),
        },
        after={"next_at": (F.min, sent_at)},
        ranges=_sample_timeline_ranges(messages, sessions),
    )
    has_messages = _total_in_interval("n_messages") > 0
    return (
        events.filter(~_is_message())
        .groupBy("hub_id", "session_id")
        .agg(
            _total_in_interval("n_messages"),
            _total_in_interval("n_bytes"),
            when(has_messages, _value_at_event(_OPENS, "next_at")).alias("first_at"),
            when(has_messages, _value_at_event(_CLOSES, "previous_at")).alias(
                "last_at"
            ),
        )
    )


def count_missed_messages(messages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each client's offline intervals with ``n_missed``; hubs keep no history to replay."""
    offline_intervals = materialize(find_offline_intervals(sessions))
    events = add_running_aggregates(
        _build_timeline(
            get_relayed_messages(messages), offline_intervals, "left_at", "back_at"
        ),
        ["hub_id"],
        _TIMELINE_ORDER,
        before={"n_missed": (F.sum, _is_message().cast("int"))},
        ranges=_sample_timeline_ranges(messages, sessions),
    )
    return (
        events.filter(~_is_message())
        .groupBy(*offline_intervals.columns)
        .agg(_total_in_interval("n_missed"))
    )


def count_message_recipients(messages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return ``(msg_id, hub_id, n_sessions, n_clients)`` per relayed message, delivered or not."""

    def deltas_to_events(deltas: DataFrame, count_col: str) -> DataFrame:
        net_deltas = deltas.groupBy("hub_id", "at").agg(F.sum("step").alias(count_col))
        return net_deltas.withColumn("kind", lit(_OPENS))

    events = (
        get_relayed_messages(messages)
        .selectExpr(
            "hub_id", "sent_at AS at", f"{_MESSAGE} AS kind", "msg_id AS event_id"
        )
        .unionByName(
            deltas_to_events(build_session_deltas(sessions, "hub_id"), "n_sessions"),
            True,
        )
        .unionByName(
            materialize(deltas_to_events(find_presence_changes(sessions), "n_clients")),
            True,
        )
        .withColumn("never", lit(False))
    )
    count_cols = ["n_sessions", "n_clients"]
    running_totals = add_running_aggregates(
        events,
        ["hub_id"],
        _TIMELINE_ORDER,
        before={count_col: (F.sum, col(count_col)) for count_col in count_cols},
        ranges=_sample_timeline_ranges(messages, sessions),
    )
    recipient_counts = running_totals.filter(_is_message()).fillna(0, count_cols)
    return recipient_counts.select(
        col("event_id").alias("msg_id"), "hub_id", *count_cols
    )
