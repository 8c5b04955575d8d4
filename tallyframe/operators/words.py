"""Words and their first characters in tables of text lines.

Nothing is normalised: ``Ab``, ``ab`` and ``ab,`` are three words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, posexplode

from tallyframe.cluster import materialize
from tallyframe.functions.clock import hour_dir_name, hour_start
from tallyframe.functions.text import initial, tokens, format_tuple_line
from tallyframe.operators.keyed import count_by_key, sum_by_key, top_per_key
from tallyframe.operators.running import RangePartitioner, add_row_numbers

_ARRIVAL_ORDER = ("arrived_at", "file_id", "line_no")


def tokenize(lines: DataFrame, column: str = "line") -> DataFrame:
    """One row per word, with ``pos`` (from 0) and ``token`` in place of the text column."""
    others = [name for name in lines.columns if name != column]
    return lines.select(*others, posexplode(tokens(column)).alias("pos", "token"))


def add_initial(words: DataFrame, column: str = "token") -> DataFrame:
    """Add ``initial``, the first code point."""
    return words.withColumn("initial", initial(column))


def word_histogram(lines: DataFrame, column: str = "line") -> DataFrame:
    """``(token, n)``, for a table or a stream."""
    return count_by_key(tokenize(lines, column), "token")


def initial_histogram(lines: DataFrame, column: str = "line") -> DataFrame:
    """``(initial, n)``, for a table or a stream."""
    return count_by_key(add_initial(tokenize(lines, column)), "initial")


def compute_word_history(lines: DataFrame) -> DataFrame:
    """``(token, n, first_seen, last_seen)`` by ``arrived_at``, for a table or a stream."""
    return (
        tokenize(lines)
        .groupBy("token")
        .agg(
            count("*").alias("n"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )


def running_counts(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    ranges: RangePartitioner | None = None,
) -> DataFrame:
    """Add ``n``, the count that a row's key has reached at that row.

    `tallyframe.streaming.counting.start_count_updates` does the same for a stream.
    """
    return add_row_numbers(rows, [key], order_by, "n", ranges)


def compute_running_initial_counts(lines: DataFrame) -> DataFrame:
    """``(file_id, line_no, pos, initial, n)``: stored text replayed in order of arrival."""
    return _count_in_arrival_order(lines, "initial")


def compute_running_word_counts(lines: DataFrame) -> DataFrame:
    """`initial_running_counts` for whole words, with ``token`` in place of ``initial``."""
    return _count_in_arrival_order(lines, "token")


def _count_in_arrival_order(lines: DataFrame, key: str) -> DataFrame:
    """Ranges are cut on the lines, so that the far more numerous words need not be stored."""
    ranged = RangePartitioner.sample(lines, _ARRIVAL_ORDER, always=True).assign(
        lines, "stretch"
    )
    words = add_initial(tokenize(ranged))
    ranges = RangePartitioner.by(col("stretch"))
    counted = running_counts(words, key, [*_ARRIVAL_ORDER, "pos"], ranges)
    return counted.select("file_id", "line_no", "pos", key, "n")


def compute_hourly_initial_counts(lines: DataFrame) -> DataFrame:
    """``(hour_folder, initial, n, line)``: the counts after each hour that raised them."""
    words = add_initial(
        tokenize(lines.withColumn("hour", hour_start(col("arrived_at"))))
    )
    hourly = words.groupBy("hour", "initial").count()
    so_far = F.sum("count").over(Window.partitionBy("initial").orderBy("hour"))
    return hourly.select(
        hour_dir_name(col("hour")).alias("hour_folder"), "initial", so_far.alias("n")
    ).withColumn("line", format_tuple_line(col("initial"), col("n")))


def get_top_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """Each initial's ``k`` most frequent words, with their ``share`` of its count."""
    counts = add_initial(materialize(word_histogram(lines)))
    leaders = top_per_key(counts, ["initial"], [desc("n"), "token"], k)
    return leaders.join(sum_by_key(counts, "initial", "n"), "initial").select(
        "initial", "place", "token", "n", (col("n") / col("total")).alias("share")
    )
