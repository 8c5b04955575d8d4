"""Chat deliveries and traffic metrics from a message stream with late and duplicate rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallyframe.cluster import materialize
from tallyframe.operators.delivery import fan_out
from tallyframe.operators.keyed import join_summary
from tallyframe.operators.messages import compute_hourly_traffic, get_relayed_messages
from tallyframe.sinks.commits import AppendTable, KeyedTable
from tallyframe.streaming.batches import checkpoint_of, start


def feed_table(spark: SparkSession, path: str) -> AppendTable:
    schema = "session_id bigint, msg_id bigint, sent_at timestamp_ntz, line string"
    return AppendTable(spark, f"{path}/feed", schema)


def start_feed(
    messages: DataFrame, sessions: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Relay each incoming message to every session that was connected when it was sent.

    Deliveries are appended to `feed_table`. Duplicates are dropped no matter how late they arrive.
    """
    relayed_messages = get_relayed_messages(messages, "line")
    message_log = AppendTable(
        messages.sparkSession, f"{output}/relayed", relayed_messages.schema
    )
    feed = feed_table(messages.sparkSession, output)

    def deliver_messages(batch_df: DataFrame, batch_id: int) -> None:
        message_log.append(batch_df, batch_id)
        logged_df = message_log.read([batch_id])
        feed.append(
            fan_out(
                logged_df,
                materialize(_filter_overlapping_sessions(logged_df, sessions)),
            ),
            batch_id,
        )

    return start(relayed_messages, deliver_messages, checkpoint_of(output), interval)


def _filter_overlapping_sessions(messages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the sessions that overlap the ``sent_at`` range of the messages on their hub.

    The batch-wide time bounds are applied as literals so the scan can skip files outside them.
    """

    def overlaps(earliest: Column, latest: Column) -> Column:
        session_end = col("disconnected_at")
        return (col("connected_at") <= latest) & (
            session_end.isNull() | (session_end > earliest)
        )

    bound_exprs = [F.min("sent_at").alias("earliest"), F.max("sent_at").alias("latest")]
    bounds = messages.agg(*(expr.cast("string") for expr in bound_exprs)).first()
    candidates = sessions.filter(
        overlaps(*(lit(bound).cast("timestamp_ntz") for bound in bounds))
    )
    with_hub_bounds = join_summary(
        candidates, messages.groupBy("hub_id").agg(*bound_exprs), ["hub_id"]
    )
    overlapping = with_hub_bounds.filter(overlaps(col("earliest"), col("latest")))
    return overlapping.select(sessions.columns)


def traffic_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "hub_id bigint, hour_start timestamp_ntz, n_kept bigint, n_blank bigint, n_senders bigint"
    return KeyedTable(spark, f"{path}/traffic", schema, ["hub_id", "hour_start"])


def start_hourly_traffic(
    messages: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert hourly traffic metrics per hub into `traffic_table` as messages arrive.

    A late message updates the row for the hour in which it was sent.
    """
    table = traffic_table(messages.sparkSession, output)
    return start(
        compute_hourly_traffic(messages),
        table.upsert,
        checkpoint_of(output),
        interval,
        "update",
    )
