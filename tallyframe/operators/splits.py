"""Line numbering for text files read in parallel splits.

Input schema: ``(file_id, split, line_no, line)``. Splits sort in file order, and ``line_no``
increments from an arbitrary offset within each split. Offsets are only valid for a single scan,
so jobs derive absolute line numbers from that same scan's counts, and only for the few lines
they report. A DataFrame without a ``split`` column already has absolute line numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index

from tallyframe.operators.keyed import join_summary


def get_line_partition_columns(lines: DataFrame) -> list[str]:
    """Return the columns that partition the ``line_no`` sequence."""
    return [name for name in ("file_id", "split") if name in lines.columns]


def with_file_line_numbers(lines: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Convert ``line_no`` to 1-based file line numbers for a subset of a scan and drop ``split``.

    ``line_counts`` must cover the whole scan, with the minimum ``line_no`` and ``n_lines`` per
    group. No group may span two splits. Repeated reads of a file are numbered independently.
    """
    if "split" not in lines.columns:
        return lines
    split_stats = line_counts.groupBy("file_id", "split").agg(
        F.min("line_no").alias("first"), F.sum("n_lines").alias("n_lines")
    )
    read_window = Window.partitionBy(
        "file_id", substring_index("split", "-", 1)
    ).orderBy("split")
    offset = F.sum("n_lines").over(read_window) - col("n_lines") + 1 - col("first")
    offsets = split_stats.select("file_id", "split", offset.alias("shift"))
    joined = join_summary(lines, offsets, ["file_id", "split"])
    return joined.withColumn("line_no", col("line_no") + col("shift")).drop(
        "split", "shift"
    )
