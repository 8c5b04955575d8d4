"""Vocabulary statistics from mergeable sketches, which avoid shuffling every distinct word."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
)

from tallyframe.operators.words import add_initial, tokenize

_MERGE_GROUPS = 64


def distinct_words(lines: DataFrame, precision: int = 13) -> DataFrame:
    """Return ``(day_label, initial, n_tokens, distinct_words)`` per day and for an ``all`` rollup.

    Distinct counts use HyperLogLog, with a standard error of about ``1.04 / sqrt(2 ** precision)``.
    The text is scanned once: the rollup is computed by merging the daily sketches.
    """
    words = add_initial(tokenize(lines.selectExpr("date(arrived_at) AS day", "line")))
    daily_sketches = words.groupBy("day", "initial").agg(
        count("*").alias("n_tokens"), hll_sketch_agg("token", precision).alias("sketch")
    )
    labels = explode(array(col("day").cast("string"), lit("all")))
    return (
        daily_sketches.withColumn("day_label", labels)
        .groupBy("day_label", "initial")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_words"),
        )
    )


def estimate_frequent_words(lines: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return ``(token, n_estimate, n_tokens)`` for words with frequency >= ``1 / inverse_support``.

    There are no false negatives. Estimates never undercount, and overcount by less than half the
    threshold, so no word below half the threshold is reported.
    """
    max_items_tracked = 10 * inverse_support
    # Merge in two stages so that no single task receives the sketches of all input splits.
    partial_sketches = (
        tokenize(lines.select("line"))
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            count("*").alias("n_tokens"),
            expr(f"approx_top_k_accumulate(token, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("n_tokens").alias("n_tokens"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_tokens = inline(expr(f"approx_top_k_estimate(sketch, {2 * inverse_support})"))
    return merged.select(top_tokens.alias("token", "n_estimate"), "n_tokens").filter(
        col("n_estimate") * inverse_support >= col("n_tokens")
    )
