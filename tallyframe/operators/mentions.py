"""Reports that join the name sheets with tokens from the text files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from tallyframe.cluster import materialize
from tallyframe.functions.text import initial
from tallyframe.operators.keyed import prefilter_by_key_hash
from tallyframe.operators.names import count_people_per_name, sum_positive_counts
from tallyframe.operators.words import initial_histogram, tokenize


def name_mentions(sheets: DataFrame, lines: DataFrame) -> DataFrame:
    """Count each name's occurrences as a token: ``(given_name, people, mentions, n_files)``.

    Most tokens are not names and are filtered out before the shuffle.
    """
    names = materialize(count_people_per_name(sheets))
    tokens = tokenize(lines).select(col("token").alias("given_name"), "file_id")
    mentions = (
        prefilter_by_key_hash(tokens, names, "given_name")
        .groupBy("given_name", "file_id")
        .count()
        .groupBy("given_name")
        .agg(F.sum("count").alias("mentions"), count("*").alias("n_files"))
    )
    return names.join(mentions, "given_name", "left").fillna(0, ["mentions", "n_files"])


def compute_initial_shares(lines: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return token and people counts per initial, with their shares of the overall totals."""
    token_counts = initial_histogram(lines).withColumnRenamed("n", "n_tokens")
    people_counts = (
        sheets.filter(col("given_name") != "")
        .groupBy(initial("given_name").alias("initial"))
        .agg(sum_positive_counts(sheets).alias("people"))
    )
    joined = materialize(token_counts.join(people_counts, "initial", "full").fillna(0))
    total_tokens, total_people = joined.agg(
        F.sum("n_tokens"), F.sum("people")
    ).collect()[0]
    return joined.withColumns(
        {
            "token_share": try_divide("n_tokens", lit(total_tokens or 0)),
            "people_share": try_divide("people", lit(total_people or 0)),
        }
    )
