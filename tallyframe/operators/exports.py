"""Parse raw name spreadsheet exports, with two extra fields after the name and two at the end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    posexplode_outer,
    size,
    struct,
    try_divide,
    when,
)

from tallyframe.cluster import materialize
from tallyframe.functions.csv import unquoted_fields, raw_fields
from tallyframe.operators.positional import clean_lines, skip_header, with_cells
from tallyframe.operators.sequences import prevent_filter_pushdown
from tallyframe.operators.splits import (
    get_line_partition_columns,
    with_file_line_numbers,
)
from tallyframe.operators.wide import YEARS, year_label

_FIRST_COUNT_FIELD = 4
_NUM_NON_COUNT_FIELDS = 5


def trim_exports(lines: DataFrame) -> DataFrame:
    """Remove the extra fields from each ``line``, preserving the other fields verbatim.

    Lines that cannot be trimmed are left unchanged and flagged with a ``reason``.
    """
    n_counts = size("fields") - _NUM_NON_COUNT_FIELDS
    reason = when(col("fields").isNull(), "broken_quoting").when(n_counts < 0, "short")
    trimmed = concat_ws(
        ",", col("fields")[0], F.slice("fields", _FIRST_COUNT_FIELD, n_counts)
    )
    return prevent_filter_pushdown(
        clean_lines(lines)
        .withColumn("fields", raw_fields(col("line")))
        .withColumn("reason", reason)
        .withColumn(
            "line", when(col("reason").isNull(), trimmed).otherwise(col("line"))
        )
        .drop("fields")
    )


def find_untrimmable_lines(lines: DataFrame) -> DataFrame:
    """Return ``(file_id, line_no, line, reason)`` for lines that `trim_exports` cannot trim."""
    rejected_record = when(
        col("reason").isNotNull(), struct("line_no", "line", "reason")
    )
    line_stats = materialize(
        trim_exports(lines)
        .groupBy(*get_line_partition_columns(lines), rejected_record.alias("refused"))
        .agg(F.min("line_no").alias("line_no"), count("*").alias("n_lines"))
    )
    rejected_lines = line_stats.filter("refused IS NOT NULL").select(
        *get_line_partition_columns(lines), "refused.*"
    )
    return with_file_line_numbers(rejected_lines, line_stats)


def split_export_records(lines: DataFrame, years: range = YEARS) -> DataFrame:
    """Skip headers, split records into ``fields`` and flag malformed ones with a ``reason``."""
    has_wrong_field_count = size("fields") != len(years) + _NUM_NON_COUNT_FIELDS
    reason = when(col("fields").isNull(), "broken_quoting").when(
        has_wrong_field_count, "field_count"
    )
    records = skip_header(lines).withColumn("fields", unquoted_fields(col("line")))
    return records.withColumn("reason", reason)


def export_records_to_columns(records: DataFrame, years: range = YEARS) -> DataFrame:
    """Expand valid records from `split_export_records` into one string column per field."""
    col_names = [
        "given_name",
        "extra_1",
        "extra_2",
        *(f"y{y}" for y in years),
        "extra_3",
        "extra_4",
    ]
    valid_records = prevent_filter_pushdown(records).filter(col("reason").isNull())
    return valid_records.selectExpr(
        *(f"fields[{i}] AS {name}" for i, name in enumerate(col_names))
    )


def parse_exports(lines: DataFrame, years: range = YEARS) -> DataFrame:
    """Skip headers and parse each record into ``given_name`` and ``cells``.

    Rejected records get a ``reason`` instead, and are the only ones to retain their ``line``.
    """
    reason = coalesce("reason", when(col("cells").isNull(), "not_integer"))
    is_valid = col("reason").isNull()
    return prevent_filter_pushdown(
        with_cells(split_export_records(lines, years), _FIRST_COUNT_FIELD, len(years))
        .withColumn("reason", reason)
        .withColumns(
            {
                "line": when(~is_valid, col("line")),
                "given_name": when(is_valid, col("fields")[0]),
                "cells": when(is_valid, col("cells")),
            }
        )
        .drop("fields")
    )


def build_year_report(
    parsed: DataFrame, prefix: str, years: range = YEARS
) -> tuple[DataFrame, DataFrame]:
    """``(year, total, prefix_total, prefix_share)``, and the refused records, from one reading.

    Takes the output of `parse_exports`. Equal refused rows are counted in ``n_copies``.
    """
    raw_record = struct(
        *(name for name in parsed.columns if name not in ("given_name", "cells"))
    )
    totals = materialize(
        parsed.select(
            when(col("reason").isNotNull(), raw_record).alias("refused"),
            col("given_name").startswith(prefix).alias("matches"),
            "cells",
        )
        .select("refused", "matches", posexplode_outer("cells").alias("position", "n"))
        .groupBy("position", "refused")
        .agg(
            F.sum("n").alias("total"),
            F.sum(when(col("matches"), col("n")).otherwise(0)).alias("prefix_total"),
            count("*").alias("n_copies"),
        )
    )
    share = try_divide("prefix_total", "total").alias("prefix_share")
    report = totals.filter("refused IS NULL").select(
        year_label(years), "total", "prefix_total", share
    )
    return report, totals.filter("refused IS NOT NULL").select("refused.*", "n_copies")
