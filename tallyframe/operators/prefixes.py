"""Compute totals for many name prefixes at once, using equi-joins instead of pairwise matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    left,
    lit,
    substring,
    transform,
    when,
)

from tallyframe.operators.keyed import join_summary, prefilter_by_key_hash
from tallyframe.operators.names import sum_array, drop_null_names
from tallyframe.operators.wide import (
    explode_cells,
    build_year_array,
    year_label,
    get_year_range,
)


def _explode_prefixes(column: str, lengths: list[int]) -> Column:
    """Explode a string into one prefix per length, skipping lengths that exceed its own."""
    valid_lengths = F.filter(
        lit(lengths).cast("array<int>"), lambda length: length <= F.length(column)
    )
    return explode(transform(valid_lengths, lambda length: left(column, length)))


def roll_up_by_prefix(sheets: DataFrame, max_length: int = 2) -> DataFrame:
    """Return ``(name_prefix, year, total)`` for every prefix of length 0 to ``max_length``."""
    prefix_totals = (
        drop_null_names(sheets)
        .groupBy(substring("given_name", 1, max_length).alias("stem"))
        .agg(build_year_array(sheets, "sum({})").alias("totals"))
        .withColumn(
            "name_prefix", _explode_prefixes("stem", list(range(max_length + 1)))
        )
    )
    return (
        explode_cells(prefix_totals, "totals", "name_prefix")
        .groupBy("name_prefix", year_label(get_year_range(sheets)))
        .agg(F.sum("n").alias("total"))
    )


def compute_prefix_request_totals(requests: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return ``(request_id, n_names, total)`` for each requested literal prefix and year range.

    Names are truncated to the requested prefix lengths and aggregated once per distinct
    prefix, so a frequently requested or empty prefix is not recomputed for every request.
    """
    years = get_year_range(sheets)
    # Safe to collect: the size is bounded by the longest prefix, not by the number of requests.
    lengths = requests.agg(collect_set(F.length("name_prefix"))).collect()[0][0]
    name_totals = (
        drop_null_names(sheets)
        .groupBy("given_name")
        .agg(build_year_array(sheets, "sum({})").alias("sums"))
    )
    sums_sql = ", ".join(f"sum(sums[{position}])" for position in range(len(years)))
    name_prefixes = name_totals.withColumn(
        "name_prefix", _explode_prefixes("given_name", lengths)
    )
    prefix_totals = (
        prefilter_by_key_hash(name_prefixes, requests, "name_prefix")
        .groupBy("name_prefix")
        .agg(count("*").alias("n_names"), expr(f"array({sums_sql})").alias("totals"))
    )
    first_year = greatest("first_year", lit(years[0]))
    last_year = least("last_year", lit(years[-1]))
    requested_totals = when(
        first_year <= last_year,
        F.slice("totals", first_year - years[0] + 1, last_year - first_year + 1),
    )
    return (
        join_summary(requests, prefix_totals, ["name_prefix"], "left")
        .withColumn("asked", requested_totals)
        .select(
            "request_id",
            coalesce("n_names", lit(0)).alias("n_names"),
            when(array_max("asked").isNotNull(), sum_array("asked")).alias("total"),
        )
    )
