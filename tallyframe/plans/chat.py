"""Queries over chat messages and sessions (``chat_messages``, ``chat_sessions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.cluster import scratch_path
from tallyframe.jobs.chat import write_feed
from tallyframe.operators import delivery
from tallyframe.operators.conversations import sessionize_messages
from tallyframe.operators.messages import build_transcript
from tallyframe.operators.presence import compute_daily_peak_concurrency
from tallyframe.sources.tables import load, load_stream
from tallyframe.streaming import chat as streams

# Shared CTEs: deduplicated messages, non-blank messages, session intervals and deliveries.
DELIVERIES_SQL = r"""
submitted AS (
    SELECT DISTINCT *, coalesce(regexp_matches(message, '[^\p{Z}\t-\r\x{85}]'), false) AS is_kept
    FROM chat_messages
), kept AS (
    SELECT *, coalesce(sender, '') || ': ' || message AS line FROM submitted WHERE is_kept
), spans AS (
    SELECT *, coalesce(disconnected_at, 'infinity') AS ends_at
    FROM chat_sessions WHERE ends_at > connected_at
), deliveries AS (
    SELECT * FROM kept JOIN spans USING (hub_id) WHERE connected_at <= sent_at AND sent_at < ends_at
)"""


def _load_messages(spark: SparkSession, tables: str) -> DataFrame:
    return load(spark, tables, "chat_messages")


def _load_sessions(spark: SparkSession, tables: str) -> DataFrame:
    return load(spark, tables, "chat_sessions")


def chat_transcript(spark: SparkSession, tables: str) -> DataFrame:
    """Return each hub's non-blank messages, formatted and numbered in the order sent."""
    return build_transcript(_load_messages(spark, tables))


CHAT_TRANSCRIPT_SQL = f"""WITH {DELIVERIES_SQL}
SELECT msg_id, hub_id, sent_at,
       row_number() OVER (PARTITION BY hub_id ORDER BY sent_at, msg_id) AS seq, line
FROM kept"""


def chat_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize messages per hub on gaps over 30 minutes and count full and partial recipients."""
    return sessionize_messages(
        _load_messages(spark, tables), _load_sessions(spark, tables)
    )


CHAT_CONVERSATIONS_SQL = f"""WITH {DELIVERIES_SQL}, marked AS (
    SELECT *, sent_at > lag(sent_at) OVER hub + INTERVAL 30 MINUTE AS is_new
    FROM kept WINDOW hub AS (PARTITION BY hub_id ORDER BY sent_at)
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY hub_id ORDER BY sent_at) AS nth
    FROM marked
), talks AS (
    SELECT hub_id, nth, min(sent_at) AS started_at, max(sent_at) AS ended_at,
           count(*) AS n_messages, count(DISTINCT coalesce(sender, '')) AS n_senders
    FROM numbered GROUP BY ALL
), seen AS (
    SELECT hub_id, nth, session_id, count(*) AS n_seen
    FROM numbered JOIN deliveries USING (hub_id, msg_id) GROUP BY ALL
)
SELECT hub_id, started_at, ended_at, n_messages, n_senders,
       count(*) FILTER (n_seen = n_messages) AS whole_sessions,
       count(*) FILTER (n_seen < n_messages) AS partial_sessions
FROM talks LEFT JOIN seen USING (hub_id, nth) GROUP BY ALL"""


def message_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the feed of messages delivered to each session."""
    output_path = scratch_path(spark, "feed")
    return write_feed(
        _load_messages(spark, tables), _load_sessions(spark, tables), output_path
    )


MESSAGE_FEED_SQL = f"""WITH {DELIVERIES_SQL}
SELECT session_id, msg_id, client_id,
       row_number() OVER (PARTITION BY session_id ORDER BY sent_at, msg_id) AS seq, line
FROM deliveries"""


def message_feed_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream all messages and return the resulting feed table."""
    messages = load_stream(spark, tables, "chat_messages")
    output_path = scratch_path(spark, "feed")
    streams.start_feed(
        messages, _load_sessions(spark, tables), output_path
    ).awaitTermination()
    return streams.feed_table(spark, output_path).read()


MESSAGE_FEED_STREAM_SQL = f"""WITH {DELIVERIES_SQL}
SELECT session_id, msg_id, sent_at, line FROM deliveries"""


def message_audience(spark: SparkSession, tables: str) -> DataFrame:
    """Count recipient sessions and clients per message, including undelivered messages."""
    return delivery.count_message_recipients(
        _load_messages(spark, tables), _load_sessions(spark, tables)
    )


MESSAGE_AUDIENCE_SQL = f"""WITH {DELIVERIES_SQL}
SELECT msg_id, hub_id, count(session_id) AS n_sessions, count(DISTINCT client_id) AS n_clients
FROM kept LEFT JOIN deliveries USING (msg_id, hub_id) GROUP BY ALL"""


def session_inbox_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Count messages and bytes received per session, with first and last message timestamps."""
    return delivery.compute_inbox_totals(
        _load_messages(spark, tables), _load_sessions(spark, tables)
    )


SESSION_INBOX_TOTALS_SQL = f"""WITH {DELIVERIES_SQL}
SELECT session_id, count(msg_id) AS n_messages, coalesce(sum(strlen(line)), 0)::BIGINT AS n_bytes,
       min(sent_at) AS first_at, max(sent_at) AS last_at
FROM chat_sessions LEFT JOIN deliveries USING (session_id) GROUP BY session_id"""


def hub_peak_connections(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily peak concurrent connections per hub."""
    return compute_daily_peak_concurrency(_load_sessions(spark, tables))


HUB_PEAK_CONNECTIONS_SQL = f"""WITH {DELIVERIES_SQL}, instants AS (
    SELECT hub_id, connected_at AS t FROM spans
    UNION SELECT hub_id, connected_at::DATE::TIMESTAMP FROM spans
)
SELECT hub_id, t::DATE AS on_day, count(*) AS peak_sessions, t AS peak_at
FROM instants JOIN spans USING (hub_id) WHERE connected_at <= t AND t < ends_at
GROUP BY hub_id, t
QUALIFY row_number() OVER (PARTITION BY hub_id, on_day ORDER BY count(*) DESC, t) = 1"""


def client_missed_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Find the gaps between each client's sessions and count the messages missed in each."""
    return delivery.count_missed_messages(
        _load_messages(spark, tables), _load_sessions(spark, tables)
    )


CLIENT_MISSED_MESSAGES_SQL = f"""WITH {DELIVERIES_SQL}, breaks AS (
    SELECT hub_id, client_id, ended.ends_at AS left_at, min(later.connected_at) AS back_at
    FROM spans ended JOIN spans later USING (hub_id, client_id)
    WHERE later.ends_at > ended.ends_at GROUP BY ALL HAVING back_at > left_at
)
SELECT *, (
    SELECT count(*) FROM kept
    WHERE kept.hub_id = breaks.hub_id AND left_at <= sent_at AND sent_at < back_at
) AS n_missed
FROM breaks"""


def chat_hourly_traffic_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream all messages and return the resulting table of hourly traffic per hub."""
    messages = load_stream(spark, tables, "chat_messages")
    output_path = scratch_path(spark, "traffic")
    streams.start_hourly_traffic(messages, output_path).awaitTermination()
    return streams.traffic_table(spark, output_path).read()


CHAT_HOURLY_TRAFFIC_STREAM_SQL = f"""WITH {DELIVERIES_SQL}
SELECT hub_id, date_trunc('hour', sent_at) AS hour_start, count(*) FILTER (is_kept) AS n_kept,
       count(*) FILTER (NOT is_kept) AS n_blank,
       count(DISTINCT coalesce(sender, '')) FILTER (is_kept) AS n_senders
FROM submitted GROUP BY ALL"""
