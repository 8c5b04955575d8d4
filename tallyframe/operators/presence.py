"""Client presence and session concurrency. A session is active over the half-open interval
``[connected_at, disconnected_at)``, which is unbounded if ``disconnected_at`` is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, struct

from tallyframe.functions.clock import day_start
from tallyframe.operators.running import RangePartitioner, add_running_aggregates


def filter_nonempty_sessions(sessions: DataFrame) -> DataFrame:
    """Keep sessions that are still open or have a positive duration."""
    end = col("disconnected_at")
    return sessions.filter(end.isNull() | (end > col("connected_at")))


def build_session_deltas(sessions: DataFrame, *keys: str) -> DataFrame:
    """Return ``(*keys, at, step)`` deltas: +1 at each session start and -1 at each end."""
    deltas = expr("stack(2, connected_at, 1, disconnected_at, -1) AS (at, step)")
    return (
        filter_nonempty_sessions(sessions)
        .select(*keys, deltas)
        .filter(col("at").isNotNull())
    )


def _count_concurrent_sessions(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count active sessions for each key and timestamp in ``deltas``.

    ``live_before`` and ``live`` are the counts before and after applying the timestamp's deltas.
    ``previous_at`` is the key's previous timestamp, and ``has_start`` flags a session start.
    """
    net_deltas = deltas.groupBy(*keys, "at").agg(
        F.sum("step").alias("step"), (F.max("step") > 0).alias("has_start")
    )
    aggregates = {
        "live_before": (F.sum, col("step")),
        "previous_at": (F.max, col("at")),
    }
    cumulative = add_running_aggregates(
        net_deltas,
        keys,
        ["at"],
        aggregates,
        ranges=RangePartitioner.sample(deltas, [*keys, "at"]),
    )
    return cumulative.fillna(0, ["live_before"]).withColumn(
        "live", col("live_before") + col("step")
    )


def find_presence_changes(sessions: DataFrame) -> DataFrame:
    """Return ``(hub_id, client_id, at, step, previous_at)`` for each client presence change.

    ``step`` is +1 (online) or -1 (offline). A client's adjacent or overlapping sessions are
    merged into one online interval. Sessions with a null ``client_id`` are ignored.
    """
    keys = ["hub_id", "client_id"]
    concurrency = _count_concurrent_sessions(
        build_session_deltas(sessions.filter(col("client_id").isNotNull()), *keys), keys
    )
    presence_delta = (col("live") > 0).cast("int") - (col("live_before") > 0).cast(
        "int"
    )
    return concurrency.select(
        *keys, "at", presence_delta.alias("step"), "previous_at"
    ).filter("step != 0")


def find_offline_intervals(sessions: DataFrame) -> DataFrame:
    """Return ``(hub_id, client_id, left_at, back_at)`` for each gap between online intervals."""
    reconnects = find_presence_changes(sessions).filter(
        "step > 0 AND previous_at IS NOT NULL"
    )
    return reconnects.selectExpr(
        "hub_id", "client_id", "previous_at AS left_at", "at AS back_at"
    )


def compute_daily_peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Return each hub's daily peak concurrency and the time it was first reached.

    Only days on which a session starts on the hub are included.
    """
    # Add a zero delta at midnight so sessions carried over from earlier days can set the peak.
    midnight_deltas = filter_nonempty_sessions(sessions).select(
        "hub_id", day_start(col("connected_at")).alias("at"), lit(0).alias("step")
    )
    concurrency = _count_concurrent_sessions(
        build_session_deltas(sessions, "hub_id").unionByName(midnight_deltas),
        ["hub_id"],
    )
    peak = F.min(struct((-col("live")).alias("rank"), "at"))
    return (
        concurrency.groupBy("hub_id", col("at").cast("date").alias("on_day"))
        .agg(
            F.max("live").alias("peak_sessions"),
            peak["at"].alias("peak_at"),
            bool_or("has_start").alias("has_start"),
        )
        .filter("has_start")
        .drop("has_start")
    )
