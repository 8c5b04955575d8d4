"""Running counts of words and initials over a text stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least
from pyspark.sql.streaming import StreamingQuery

from tallyframe.cluster import materialize, repartition_for_compute
from tallyframe.jobs.counting import count_initials
from tallyframe.operators import words
from tallyframe.operators.keyed import count_by_key
from tallyframe.operators.sequences import explode_range
from tallyframe.sinks.commits import KeyedTable
from tallyframe.sinks.files import format_tuple_lines
from tallyframe.sinks.hourly import RollingPolicy, write_hourly
from tallyframe.sources.lines import Paths, read_lines, read_line_stream
from tallyframe.streaming.batches import get_unique_batch_name, checkpoint_of, start

_UPDATES_PER_CHUNK = 1 << 14


def extract_initials(lines: DataFrame) -> DataFrame:
    """Return one ``(initial)`` row per word."""
    return words.add_initial(words.tokenize(lines)).select("initial")


def start_changed_counts(
    stream: DataFrame,
    key: str,
    output: str,
    interval: str | None = None,
    checkpoint: str | None = None,
    policy: RollingPolicy = RollingPolicy(),
) -> StreamingQuery:
    """Append one ``(key,count)`` line for each key updated by a micro-batch."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_hourly(
            format_tuple_lines(batch_df),
            output,
            policy,
            get_unique_batch_name(batch_df, batch_id),
        )

    checkpoint = checkpoint or checkpoint_of(output)
    return start(count_by_key(stream, key), write_batch, checkpoint, interval, "update")


def start_count_updates(
    stream: DataFrame,
    key: str,
    output: str,
    interval: str | None = None,
    checkpoint: str | None = None,
    policy: RollingPolicy = RollingPolicy(),
) -> StreamingQuery:
    """Append a ``(key,count)`` line with the running count for every input row.

    Rows with the same key are interchangeable, so they need not be shuffled to a single task.
    Each batch is aggregated by key, then the counts between each key's old and new total are
    generated in parallel. The totals are committed last, which marks the batch as complete.
    """
    checkpoint = checkpoint or checkpoint_of(output)
    schema = count_by_key(stream, key).schema
    totals = KeyedTable(stream.sparkSession, f"{checkpoint}/totals", schema, [key])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if totals.changes.has(batch_id):
            return
        batch_counts = count_by_key(batch_df, key).withColumn("added", col("n"))
        updated_totals = materialize(
            batch_counts.unionByName(totals.read(), allowMissingColumns=True)
            .groupBy(key)
            .agg(F.sum("n").alias("n"), F.sum("added").alias("added"))
            .filter("added > 0")
        )
        lines = format_tuple_lines(_explode_count_updates(updated_totals, key))
        write_hourly(lines, output, policy, get_unique_batch_name(batch_df, batch_id))
        totals.upsert(updated_totals, batch_id)

    return start(stream.select(key), write_batch, checkpoint, interval)


def _explode_count_updates(updated_totals: DataFrame, key: str) -> DataFrame:
    first = col("n") - col("added") + 1
    stop = col("n") + 1
    chunk_start = col("piece")
    chunks = repartition_for_compute(
        explode_range(updated_totals, "piece", first, stop, _UPDATES_PER_CHUNK)
    )
    counts = explode_range(
        chunks, "count", chunk_start, least(chunk_start + _UPDATES_PER_CHUNK, stop)
    )
    return counts.select(key, "count")


def run_initial_counts(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    discovery_interval: str | None = None,
    checkpoint: str | None = None,
    drain: bool = False,
    policy: RollingPolicy = RollingPolicy(),
) -> StreamingQuery | None:
    """Count words by their first character, reading ``inputs`` recursively.

    Without ``discovery_interval``, run a batch job that writes the final counts. Otherwise start
    a stream that writes every update; ``drain`` stops it once all available files are processed.
    """
    if discovery_interval is None:
        count_initials(read_lines(spark, inputs, recursive=True), output, policy)
        return None
    interval = None if drain else discovery_interval
    stream = extract_initials(read_line_stream(spark, inputs))
    return start_count_updates(stream, "initial", output, interval, checkpoint, policy)


def word_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "token string, n bigint, first_seen timestamp_ntz, last_seen timestamp_ntz"
    return KeyedTable(spark, f"{path}/words", schema, ["token"])


def start_word_counts(
    lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a running count per word as text arrives.

    Each batch upserts only the changed words into `word_table`.
    """
    table = word_table(lines.sparkSession, output)
    return start(
        words.compute_word_history(lines),
        table.upsert,
        checkpoint_of(output),
        interval,
        "update",
    )
