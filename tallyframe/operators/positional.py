"""Parse name sheet lines by field position, treating quotes as literals and skipping headers.

Inputs must have a ``line`` column; other columns are passed through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    raise_error,
    size,
    split,
    struct,
    transform,
    when,
)

from tallyframe.cluster import materialize
from tallyframe.functions.csv import all_integers, as_integer, clean_line
from tallyframe.operators.wide import NAME_LABEL, YEARS, explode_cells, year_label

HEADER_PREFIX = f"{NAME_LABEL},"


def clean_lines(lines: DataFrame) -> DataFrame:
    """Remove the byte order marks and carriage returns left by spreadsheet exports."""
    return lines.withColumn("line", clean_line(col("line")))


def skip_header(lines: DataFrame, prefix: str = HEADER_PREFIX) -> DataFrame:
    """Clean the lines and drop headers, including mid-file headers in concatenated files."""
    return clean_lines(lines).filter(~col("line").startswith(prefix))


def split_fields(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Add ``fields`` by splitting each line on ``sep``, preserving empty fields."""
    escaped_sep = "".join(char if char.isalnum() else f"\\{char}" for char in sep)
    return lines.withColumn("fields", split("line", escaped_sep))


def parse_counts(
    df: DataFrame, columns: Sequence[str], strict: bool = True
) -> DataFrame:
    """Parse string columns into ``bigint`` counts.

    A value that is not a 32-bit integer raises an error when an action evaluates it, or becomes
    null if ``strict`` is false.
    """

    def parse_column(name: str):
        raw_value = col(name)
        parse_error = raise_error(
            concat(lit(f"column {name} is not an integer: "), raw_value)
        )
        fallback = when(raw_value.isNotNull(), parse_error) if strict else lit(None)
        return coalesce(as_integer(raw_value), fallback).cast("bigint")

    return df.withColumns({name: parse_column(name) for name in columns})


def with_cells(df: DataFrame, first_field: int, n_cells: int) -> DataFrame:
    """Add ``cells``, an integer array of ``n_cells`` fields from ``first_field`` (1-based).

    The array is null if any of those fields is missing or is not an integer.
    """
    raw_values = col("_texts")
    parsed_values = col("cells")
    is_valid = (size(raw_values) == n_cells) & all_integers(raw_values, parsed_values)
    return (
        df.withColumn("_texts", F.slice("fields", first_field, n_cells))
        .withColumn("cells", raw_values.try_cast("array<int>"))
        .withColumn("cells", when(is_valid, parsed_values))
        .drop("_texts")
    )


def parse_positional(lines: DataFrame, years: range = YEARS) -> DataFrame:
    """Add ``fields``, ``given_name`` and ``cells``; ``cells`` is null for malformed lines."""
    parsed = with_cells(split_fields(skip_header(lines)), 2, len(years))
    return parsed.withColumn("given_name", col("fields")[0])


def find_bad_lines(lines: DataFrame, years: range = YEARS) -> DataFrame:
    """Return malformed lines with ``n_fields``, ``reason`` and their first invalid cell."""
    # Filter out clearly valid lines with one regex so that only the few remaining are parsed.
    valid_line_pattern = rf"\A[^,]*+(?:,\d{{1,9}}+){{{len(years)}}}+(?:,|\r?\z)"
    candidates = split_fields(
        skip_header(lines.filter(~col("line").rlike(valid_line_pattern)))
    )
    has_missing_fields = size("fields") <= len(years)
    invalid_flags = transform(
        F.slice("fields", 2, len(years)), lambda text: as_integer(text).isNull()
    )
    first_invalid_index = when(
        ~has_missing_fields, array_position(invalid_flags, True).cast("int")
    )
    return (
        candidates.withColumn("first_bad", first_invalid_index)
        .filter("NOT first_bad <=> 0")
        .select(
            *lines.columns,
            size("fields").alias("n_fields"),
            when(has_missing_fields, "short").otherwise("not_integer").alias("reason"),
            year_label(years, col("first_bad") - 1).alias("bad_year"),
            get("fields", "first_bad").alias("bad_text"),
        )
    )


def unpivot_positional(lines: DataFrame, years: range = YEARS) -> DataFrame:
    """Unpivot valid lines to one ``(..., year, given_name, n)`` row per cell, including zeros."""
    passthrough_columns = [name for name in lines.columns if name != "line"]
    cells = explode_cells(
        parse_positional(lines, years), "cells", *passthrough_columns, "given_name"
    )
    return cells.select(
        *passthrough_columns, year_label(years), "given_name", col("n").cast("bigint")
    )


def compute_year_totals(
    lines: DataFrame, years: range = YEARS
) -> tuple[DataFrame, DataFrame]:
    """Return ``(year, total, n_lines)`` for valid lines and the `find_bad_lines` report.

    ``n_lines`` counts the non-zero cells. To avoid a second scan, malformed lines pass through
    the aggregation as separate groups, with duplicates counted in ``n_copies``.
    """
    parsed = parse_positional(lines.withColumn("raw", struct(*lines.columns)), years)
    aggregated = materialize(
        parsed.selectExpr("cells", "if(cells IS NULL, raw, NULL) AS refused")
        .selectExpr("refused", "posexplode_outer(cells) AS (position, n)")
        .groupBy("position", "refused")
        .agg(
            F.sum("n").alias("total"),
            count_if(col("n") != 0).alias("n_lines"),
            count("*").alias("n_copies"),
        )
    )
    totals = aggregated.filter("refused IS NULL").select(
        year_label(years), "total", "n_lines"
    )
    rejected = aggregated.filter("refused IS NOT NULL").select("refused.*", "n_copies")
    return totals, find_bad_lines(rejected, years)
