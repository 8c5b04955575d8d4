"""Individual steps of the counting and chat jobs, exposed as standalone queries for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.cluster import materialize, scratch_path
from tallyframe.jobs.counting import read_counts
from tallyframe.operators import delivery, keyed, messages, words
from tallyframe.plans.chat import DELIVERIES_SQL
from tallyframe.plans.text import INITIAL_COUNTS_JOB_SQL, WORD_COUNTS_JOB_SQL, WORDS_SQL
from tallyframe.sinks import hourly
from tallyframe.sinks.files import format_tuple_lines
from tallyframe.sources.tables import load, load_stream
from tallyframe.streaming.counting import start_changed_counts


def tokenize(spark: SparkSession, tables: str) -> DataFrame:
    """Return each token with its line's key columns and its position in the line."""
    return words.tokenize(load(spark, tables, "text_lines"))


TOKENIZE_SQL = f"WITH {WORDS_SQL} SELECT * EXCLUDE (initial) FROM words"


def first_char(spark: SparkSession, tables: str) -> DataFrame:
    """Return the given name and its initial for each row of the typed sheets."""
    names = load(spark, tables, "name_counts").select("sheet_id", "given_name")
    return words.add_initial(names, "given_name")


FIRST_CHAR_SQL = (
    "SELECT sheet_id, given_name, left(given_name, 1) AS initial FROM name_counts"
)


def count_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Count the words in each text file."""
    return keyed.count_by_key(tokenize(spark, tables), "file_id")


COUNT_BY_KEY_SQL = (
    f"WITH {WORDS_SQL} SELECT file_id, count(*) AS n FROM words GROUP BY ALL"
)


def initial_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Count words per initial without writing files."""
    return words.initial_histogram(load(spark, tables, "text_lines"))


INITIAL_HISTOGRAM_SQL = INITIAL_COUNTS_JOB_SQL


def word_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Count the occurrences of each word without writing files."""
    return words.word_histogram(load(spark, tables, "text_lines"))


WORD_HISTOGRAM_SQL = WORD_COUNTS_JOB_SQL


def running_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the running count of each token, in arrival order."""
    return words.compute_running_word_counts(load(spark, tables, "text_lines"))


RUNNING_COUNTS_SQL = f"""WITH {WORDS_SQL}
SELECT file_id, line_no, pos, token,
       row_number() OVER (PARTITION BY token ORDER BY arrived_at, file_id, line_no, pos) AS n
FROM words"""


def stream_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the final count per word from a stream that writes once per micro-batch."""
    stream = words.tokenize(load_stream(spark, tables, "text_lines"))
    output = scratch_path(spark, "words")
    start_changed_counts(stream, "token", output).awaitTermination()
    return (
        read_counts(spark, output, "token").groupBy("token").agg(F.max("n").alias("n"))
    )


STREAM_COUNTS_SQL = WORD_COUNTS_JOB_SQL


def write_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Write word counts to rolling files in the current hour's directory and read them back."""
    output = scratch_path(spark, "hourly")
    hourly.write_hourly(format_tuple_lines(word_histogram(spark, tables)), output)
    return read_counts(spark, output, "token")


WRITE_HOURLY_SQL = WORD_COUNTS_JOB_SQL


def drop_blank(spark: SparkSession, tables: str) -> DataFrame:
    """Drop empty and whitespace-only messages from the chat log, keeping duplicates."""
    return messages.drop_blank(load(spark, tables, "chat_messages"))


DROP_BLANK_SQL = (
    f"WITH {DELIVERIES_SQL} SELECT * FROM chat_messages SEMI JOIN kept USING (msg_id)"
)


def format_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Format each chat log row as the line that clients would display."""
    return messages.format_messages(load(spark, tables, "chat_messages")).select(
        "msg_id", "line"
    )


FORMAT_MESSAGES_SQL = """
SELECT msg_id, coalesce(sender, '') || ': ' || message AS line FROM chat_messages"""


def fan_out(spark: SparkSession, tables: str) -> DataFrame:
    """Join each distinct message, including blank ones, to the sessions connected at send time."""
    message_log = load(spark, tables, "chat_messages").select(
        "msg_id", "hub_id", "sent_at"
    )
    deduplicated = keyed.deduplicate(message_log, ["msg_id"])
    deliveries = delivery.fan_out(
        materialize(deduplicated), load(spark, tables, "chat_sessions")
    )
    return deliveries.select("msg_id", "session_id", "client_id")


FAN_OUT_SQL = f"""WITH {DELIVERIES_SQL}
SELECT msg_id, session_id, client_id FROM submitted JOIN spans USING (hub_id)
WHERE connected_at <= sent_at AND sent_at < ends_at"""
