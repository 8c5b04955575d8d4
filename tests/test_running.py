import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number

from tallyframe.operators.running import (
    RangePartitioner,
    add_row_numbers,
    add_running_aggregates,
    sort_and_number,
)
from tallyframe.operators.sequences import explode_range
from tests.awkward import timestamp_at
from tests.helpers import to_multiset, create_df, override_spark_conf


@pytest.fixture
def events(spark):
    rng = random.Random(5)
    timestamps = [
        None,
        timestamp_at(0),
        timestamp_at(150),
        timestamp_at(150.00000002),
        timestamp_at(-1e8),
    ]
    keys = ["hot"] * 6 + [None, "", '"', "😀", "Ａ"]
    rows = [
        (rng.choice(keys), rng.choice(timestamps), n, rng.choice([None, -2, 5]))
        for n in range(600)
    ]
    return create_df(spark, rows, "key string, at timestamp_ntz, id int, amount int")


@pytest.mark.parametrize("sampled", ["id >= 0", "key = '😀'", "false"])
def test_running_aggregates_match_window_functions_for_any_range_boundaries(
    events, sampled
):
    partitioner = RangePartitioner.sample(
        events.filter(sampled), ["key", "at", "id"], always=True
    )
    amount = col("amount")
    preceding_aggs = {"sum": (F.sum, amount)}
    following_aggs = {"min": (F.min, amount)}
    result_df = add_running_aggregates(
        events, ["key"], ["at", "id"], preceding_aggs, following_aggs, partitioner
    )
    window = Window.partitionBy("key").orderBy("at", "id")
    expected_df = events.select(
        "*",
        F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.min(amount).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert to_multiset(result_df) == to_multiset(expected_df)


def test_hot_key_with_tied_timestamps_is_partitioned_evenly(spark, as_if_large):
    skewed_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "7 AS at", "id"
    )
    sizes_df = (
        RangePartitioner.sample(skewed_df, skewed_df.columns)
        .assign(skewed_df, "range")
        .groupBy("range")
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 9_000


def test_row_numbers_restart_for_each_key(events, as_if_large):
    expected = row_number().over(Window.partitionBy("key").orderBy("at", "id"))
    numbered_df = add_row_numbers(events, ["key"], ["at", "id"], "n")
    assert to_multiset(numbered_df) == to_multiset(events.withColumn("n", expected))


@pytest.mark.parametrize("n_rows", [0, 3, 1000])
def test_global_row_numbers_are_consecutive_across_partitions(spark, n_rows):
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        descending_df = spark.range(n_rows).selectExpr("-id AS id")
        numbered_df = sort_and_number(descending_df, ["id"], "n", start=0)
    assert numbered_df.collect() == [(n + 1 - n_rows, n) for n in range(n_rows)]


def test_explode_range_matches_python_range(spark):
    bounds = [
        (0, 0, 1),
        (5, 2, 1),
        (3, 4, 9),
        (-2, 200_000, 1),
        (2**40, 2**40 + 400_000, 3),
    ]
    bounds_df = create_df(spark, bounds, "start long, stop long, step long")
    exploded_df = explode_range(bounds_df, "n", *map(col, bounds_df.columns))
    summary_df = exploded_df.groupBy("start").agg(count("n"), F.sum("n"))
    assert to_multiset(summary_df) == to_multiset(
        (r.start, len(r), sum(r)) for r in (range(*b) for b in bounds) if r
    )
