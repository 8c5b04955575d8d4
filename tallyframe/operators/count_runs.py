"""Reconcile counting runs that appended to shared output folders, often for the same input.

Runs are ``(run_id, output_folder, input_id, finished_at)``. Their counts are
``(run_id, count_key, n)``, as returned by `tallyframe.operators.count_logs.parse_log`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lit,
    struct,
    try_sum,
    when,
    xxhash64,
)

from tallyframe.cluster import materialize
from tallyframe.operators.count_logs import COUNTER_KEYS
from tallyframe.operators.keyed import join_summary

INPUT_KEYS = ("output_folder", "input_id")


def get_final_counts(counts: DataFrame) -> DataFrame:
    """Return the maximum count for each run and key."""
    return counts.groupBy(*COUNTER_KEYS).agg(F.max("n").alias("n"))


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest finished run per folder and known input, breaking ties by highest ID."""
    latest = F.max(struct("finished_at", "run_id")).alias("latest")
    finished = runs.dropna(subset=["input_id", "finished_at"])
    return finished.groupBy(*INPUT_KEYS).agg(latest).select(*INPUT_KEYS, "latest.*")


def compute_folder_totals(runs: DataFrame, final_counts: DataFrame) -> DataFrame:
    """Return ``(output_folder, count_key, n_inputs, total)``; totals beyond 64 bits are null."""
    by_key = final_counts.join(runs, "run_id").groupBy("output_folder", "count_key")
    return by_key.agg(count("*").alias("n_inputs"), try_sum("n").alias("total"))


def compare_runs(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """Compare runs grouped by folder and input. A run with an unknown input is its own group.

    ``group_runs`` is the group size. ``agreeing_runs`` counts the runs with exactly this run's
    ``n_keys`` keys and final counts. ``minority_keys`` counts the keys for which at most half of
    the group has this run's value, treating a missing key as a value.

    To avoid a self-join, runs are compared by a 128-bit digest. Missing keys are never
    enumerated; they are counted by subtracting the run's keys from the group's.
    """
    singleton_id = when(col("input_id").isNull(), col("run_id")).alias("alone")
    runs = runs.select(
        "run_id", *INPUT_KEYS, struct(*INPUT_KEYS, singleton_id).alias("group")
    )
    group_sizes = runs.groupBy("group").agg(count("*").alias("group_runs"))
    runs = materialize(join_summary(runs, group_sizes, ["group"]))
    final_counts = materialize(
        join_summary(runs.drop(*INPUT_KEYS), get_final_counts(counts), ["run_id"])
    )

    key_cols = ["group", "group_runs", "count_key"]
    is_minority = 2 * col("count") <= col("group_runs")
    is_common = 2 * col("count") >= col("group_runs")
    minority_values = materialize(
        final_counts.groupBy(*key_cols, "n").count().filter(is_minority)
    )
    common_keys = materialize(final_counts.groupBy(*key_cols).count().filter(is_common))

    def count_matches_per_run(
        lookup: DataFrame, join_keys: list[str], output_col: str
    ) -> DataFrame:
        return (
            final_counts.join(lookup, join_keys, "left_semi")
            .groupBy("run_id")
            .agg(count("*").alias(output_col))
        )

    digest = (
        bit_xor(xxhash64(lit(salt), "count_key", "n")).alias(salt) for salt in "ab"
    )
    fingerprints = final_counts.groupBy("run_id").agg(
        count("*").alias("n_keys"), *digest
    )
    run_stats = materialize(
        runs.join(fingerprints, "run_id", "left")
        .join(
            count_matches_per_run(minority_values, [*key_cols, "n"], "n_rare"),
            "run_id",
            "left",
        )
        .join(count_matches_per_run(common_keys, key_cols, "n_usual"), "run_id", "left")
        .fillna(0, ["n_keys", "a", "b", "n_rare", "n_usual"])
    )
    fingerprint_cols = ["group", "n_keys", "a", "b"]
    agreement_counts = run_stats.groupBy(*fingerprint_cols).agg(
        count("*").alias("agreeing_runs")
    )
    common_key_counts = common_keys.groupBy("group").agg(count("*").alias("all_usual"))
    compared = join_summary(run_stats, agreement_counts, fingerprint_cols)
    return join_summary(compared, common_key_counts, ["group"], "left").selectExpr(
        "run_id",
        *INPUT_KEYS,
        "n_keys",
        "group_runs",
        "agreeing_runs",
        "n_rare + coalesce(all_usual, 0) - n_usual AS minority_keys",
    )
