"""Batch jobs that write ``(key,count)`` lines to hourly directories or read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyframe.cluster import materialize
from tallyframe.functions.text import parse_tuple_line
from tallyframe.operators import count_logs, count_runs, words
from tallyframe.sinks.commits import KeyedTable
from tallyframe.sinks.files import format_tuple_lines
from tallyframe.sinks.hourly import (
    RollingPolicy,
    overwrite_hourly_folders,
    write_hourly,
)
from tallyframe.sinks.quarantine import quarantine
from tallyframe.sources.lines import read_hour_folders


def count_initials(
    lines: DataFrame, output: str, rolling: RollingPolicy = RollingPolicy()
) -> None:
    """Append word counts by first character to the current hour's directory."""
    write_hourly(format_tuple_lines(words.initial_histogram(lines)), output, rolling)


def count_words(
    lines: DataFrame, output: str, rolling: RollingPolicy = RollingPolicy()
) -> None:
    """Append the count of each word to the current hour's directory."""
    write_hourly(format_tuple_lines(words.word_histogram(lines)), output, rolling)


def read_counts(spark: SparkSession, output: str, key_col: str) -> DataFrame:
    """Read every line that counting runs have appended to ``output`` as ``(key_col, n)``."""
    lines = read_hour_folders(spark, output)
    return lines.select(*parse_tuple_line(lines["line"])).toDF(key_col, "n")


def backfill_hours(lines: DataFrame, output: str) -> DataFrame:
    """Write each initial's running count as of each arrival hour to that hour's directory.

    Only output from earlier backfills of the same hours is overwritten.
    Returns ``(hour_folder, initial, n, line)``.
    """
    hourly_counts = materialize(words.compute_hourly_initial_counts(lines))
    overwrite_hourly_folders(hourly_counts, output, "backfill")
    return hourly_counts


def latest_counts_table(
    spark: SparkSession, path: str, run_id_type: str = "bigint"
) -> KeyedTable:
    """Return the table maintained by `compact_log`. Runs read from directories have ``string`` ids."""
    schema = f"run_id {run_id_type}, count_key string, n bigint, hour_folder string"
    return KeyedTable(spark, f"{path}/latest", schema, count_logs.COUNTER_KEYS)


def compact_log(log: DataFrame, output: str) -> DataFrame:
    """Compact the output of counting runs to the latest count per key.

    Incoming counts are compared with stored ones, so replaying old lines never lowers a count.
    Malformed lines are quarantined. Returns all rows of `latest_counts_table`.
    """
    table = latest_counts_table(log.sparkSession, output, dict(log.dtypes)["run_id"])
    incoming = materialize(count_logs.get_latest_counts(count_logs.parse_log(log)))
    table.upsert(
        count_logs.get_latest_counts(incoming.unionByName(table.read(keys_of=incoming)))
    )
    quarantine(count_logs.find_malformed_lines(log), output, "lines")
    return table.read()


def consolidate_runs(runs: DataFrame, log: DataFrame, output: str) -> DataFrame:
    """Merge counting runs into the stored totals per output directory, counting each input once.

    Each input uses the counts of its most recently finished run, regardless of load order. Only
    directories that these runs appended to are re-aggregated. Every step is idempotent, so a failed
    load can be rerun. Returns all ``(output_folder, count_key, n_inputs, total)`` rows.
    """

    def get_table(name: str, schema: str, *keys: str) -> KeyedTable:
        return KeyedTable(runs.sparkSession, f"{output}/{name}", schema, keys)

    inputs_schema = "output_folder string, input_id bigint, finished_at timestamp_ntz, run_id bigint"
    totals_schema = (
        "output_folder string, count_key string, n_inputs bigint, total bigint"
    )
    inputs = get_table("inputs", inputs_schema, *count_runs.INPUT_KEYS)
    counts = get_table(
        "counts", "run_id bigint, count_key string, n bigint", *count_logs.COUNTER_KEYS
    )
    totals = get_table("totals", totals_schema, "output_folder", "count_key")

    def read_affected(table: KeyedTable) -> DataFrame:
        return table.read().join(
            runs.select("output_folder").distinct(), "output_folder"
        )

    latest_runs = materialize(
        count_runs.get_latest_runs(read_affected(inputs).unionByName(runs, True))
    )
    all_counts = counts.read().unionByName(
        count_logs.parse_log(log).drop("hour_folder")
    )
    final_counts = materialize(
        count_runs.get_final_counts(all_counts.join(latest_runs, "run_id", "left_semi"))
    )
    counts.upsert(final_counts.join(runs, "run_id", "left_semi"))
    inputs.upsert(latest_runs)
    new_totals = materialize(
        count_runs.compute_folder_totals(latest_runs, final_counts)
    )
    stale_totals = (
        read_affected(totals)
        .filter("n_inputs > 0")
        .join(new_totals, totals.keys, "left_anti")
    )
    totals.upsert(new_totals.unionByName(stale_totals.withColumn("n_inputs", lit(0))))
    return totals.read().filter("n_inputs > 0")
