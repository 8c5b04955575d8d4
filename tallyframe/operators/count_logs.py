"""Parse counting run logs: ``(run_id, hour_folder, line)`` rows with ``(key,count)`` lines.

Counts are cumulative, so the maximum is the latest, regardless of where a restart wrote it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lag, least, lit, struct, when

from tallyframe.functions.text import is_tuple_line, parse_tuple_line
from tallyframe.operators.running import add_running_aggregates

COUNTER_KEYS = ("run_id", "count_key")


def parse_log(log: DataFrame) -> DataFrame:
    """Parse well-formed lines into ``(run_id, count_key, n, hour_folder)``."""
    key, count = parse_tuple_line(col("line"))
    return log.filter(is_tuple_line(col("line"))).select(
        "run_id", key.alias("count_key"), count.alias("n"), "hour_folder"
    )


def find_malformed_lines(log: DataFrame) -> DataFrame:
    return log.filter(~is_tuple_line(col("line")))


def _get_max_count_per_folder(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*COUNTER_KEYS, "hour_folder").agg(F.max("n").alias("n"))


def get_latest_counts(counts: DataFrame) -> DataFrame:
    """Return each counter's maximum parsed count and the earliest folder that contains it."""
    max_count_record = F.min(
        struct((-col("n")).alias("rank"), "n", "hour_folder")
    ).alias("best")
    latest = (
        _get_max_count_per_folder(counts).groupBy(*COUNTER_KEYS).agg(max_count_record)
    )
    return latest.select(*COUNTER_KEYS, "best.n", "best.hour_folder")


def compute_hourly_growth(counts: DataFrame) -> DataFrame:
    """Return each counter's running maximum ``n`` and ``growth`` since its previous hour folder."""
    hour_window = Window.partitionBy(*COUNTER_KEYS).orderBy("hour_folder")
    running_max = _get_max_count_per_folder(counts).withColumn(
        "n", F.max("n").over(hour_window)
    )
    return running_max.withColumn("growth", col("n") - lag("n").over(hour_window))


def find_gaps_and_duplicates(counts: DataFrame) -> DataFrame:
    """Return the ranges ``first_n..last_n`` of missing or duplicated counts.

    Each line is emitted for both ``n`` and ``n + 1``, so one aggregation finds where the number of
    occurrences changes. Only those few change points are sorted; each range ends before the next.
    """

    def count_occurrences(shift: int) -> Column:
        return least(count_if(col("shift") == shift), lit(2))

    change_points = (
        counts.withColumn("shift", explode(lit([0, 1])))
        .groupBy(*COUNTER_KEYS, (col("n") + col("shift")).alias("first_n"))
        .agg(
            count_occurrences(0).alias("copies"),
            count_occurrences(1).alias("copies_before"),
        )
        .filter(col("copies") != col("copies_before"))
    )
    count_ranges = add_running_aggregates(
        change_points,
        COUNTER_KEYS,
        ["first_n"],
        after={"last_n": (F.min, col("first_n") - 1)},
    )
    kind = when(col("copies") == 0, "lost").otherwise("repeated").alias("kind")
    anomalies = count_ranges.filter((col("copies") != 1) & col("last_n").isNotNull())
    return anomalies.select(*COUNTER_KEYS, "first_n", "last_n", kind)
