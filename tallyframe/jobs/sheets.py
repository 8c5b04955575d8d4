"""Jobs that process the raw lines of spreadsheet exports and name sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyframe.cluster import materialize
from tallyframe.folders import atomic_output_dir
from tallyframe.operators import exports, labelled, positional
from tallyframe.operators.keyed import sort_by_key
from tallyframe.operators.splits import get_line_partition_columns
from tallyframe.operators.wide import NAME_LABEL, YEARS, cells_to_columns
from tallyframe.sinks.files import (
    overwrite_table,
    write_csv,
    write_key_value,
    write_tuples,
)
from tallyframe.sinks.quarantine import raise_if_any_rejected, quarantine


def prepare_exports(lines: DataFrame, output: str) -> DataFrame:
    """Trim raw exports into name sheets, overwriting any existing output.

    Each export is written to a ``file_id=<id>`` partition, which other jobs read as one file. A
    large export spans several part files, whose path order preserves line order. Input that is
    already split is written per split, without a shuffle. Returns the trimmed lines.
    """
    trimmed = exports.trim_exports(lines).filter(col("reason").isNull()).drop("reason")
    partition_cols = get_line_partition_columns(lines)
    sort_fn = (
        trimmed.sortWithinPartitions if "split" in partition_cols else trimmed.orderBy
    )
    sorted_lines = sort_fn(*partition_cols, "line_no").select(*partition_cols, "line")
    sorted_lines.write.mode("overwrite").partitionBy(*partition_cols).text(output)
    quarantine(exports.find_untrimmable_lines(lines), output, "lines")
    return trimmed


def report_year_totals(
    lines: DataFrame, output: str, strict: bool = False, years: range = YEARS
) -> None:
    """Sum births per year, mapping fields to years by position.

    Atomically writes ``year<TAB>total`` lines, sorted by year, to a directory that must not
    already exist. Invalid lines are quarantined, or fail the job if ``strict`` is set.
    """
    with atomic_output_dir(lines.sparkSession, output) as staging_dir:
        totals, rejected = positional.compute_year_totals(lines, years)
        if strict:
            raise_if_any_rejected(rejected)
        write_key_value(
            sort_by_key(totals.select("year", "total"), "year"), staging_dir
        )
        if not strict:
            quarantine(rejected, staging_dir, "lines")


def report_prefix_total(
    lines: DataFrame,
    output: str,
    prefix: str = "MA",
    year: int = 2016,
    strict: bool = False,
    by_label: bool = False,
) -> DataFrame:
    """Sum births in ``year`` for names starting with ``prefix``, from sheets with headers.

    Overwrites ``csv`` (with the header ``sum(<year>)``) and ``tuples`` under ``output``.
    Each file must have the standard header or, with ``by_label``, any header that contains the
    year exactly once. Other files are quarantined, or fail the job if ``strict`` is set.
    Returns ``(year, total)`` if any record matches. With ``by_label``, always returns one row:
    ``(year, n_files, total)``.
    """
    if not by_label and year not in YEARS:
        raise ValueError(f"name sheets have no year {year}")
    field_index = None if by_label else YEARS.index(year) + 1
    is_valid_header = (
        labelled.has_label(year) if by_label else labelled.is_standard_header()
    )
    summary = materialize(labelled.summarize_for_prefix(lines, prefix, field_index))
    headers = labelled.get_first_headers(summary)
    accepted = headers.filter(is_valid_header)
    rejected = labelled.find_rejected_files(headers, is_valid_header)
    if strict:
        raise_if_any_rejected(rejected)
    total = materialize(labelled.compute_prefix_total(summary, accepted, year))
    write_csv(total.agg(F.sum("total").alias(f"sum({year})")), f"{output}/csv")
    write_tuples(total, f"{output}/tuples")
    quarantine(rejected, output, "files")
    quarantine(labelled.find_malformed_csv_lines(summary), output, "lines")
    if not by_label:
        return total
    file_counts = accepted.select(
        lit(str(year)).alias("year"), count("*").alias("n_files")
    )
    return file_counts.withColumn("total", total.select("total").scalar())


def report_exports(
    lines: DataFrame, output: str, prefix: str = "MA", years: range = YEARS
) -> None:
    """Run the full pipeline from raw exports to a report of overall and prefix totals per year.

    Under ``output``, overwrites ``records`` with the trimmed valid records and ``report`` with
    the totals.
    """
    parsed = exports.parse_exports(lines, years)
    valid_records = parsed.filter(col("reason").isNull())
    sheet = cells_to_columns(
        valid_records.withColumnRenamed("given_name", NAME_LABEL), NAME_LABEL, years
    )
    write_csv(sheet, f"{output}/records")
    report, rejected = exports.build_year_report(parsed, prefix, years)
    quarantine(rejected, output, "lines")
    write_csv(sort_by_key(report, "year"), f"{output}/report")


def combine_sheets(lines: DataFrame, output: str) -> DataFrame:
    """Compute yearly totals across sheets with different schemas, matching columns by header.

    Expects ``(file_id, line_no, line)``. Overwrites ``output`` with the totals as CSV and returns
    them. Files without a valid header are quarantined.
    """
    headers = materialize(labelled.extract_file_headers(lines))
    totals = materialize(labelled.sum_by_label(lines, headers))
    write_csv(sort_by_key(totals, "year"), output)
    quarantine(
        labelled.find_rejected_files(headers, labelled.is_year_header()),
        output,
        "files",
    )
    return totals


def load_valid_export_columns(lines: DataFrame, output: str) -> DataFrame:
    """Parse exports into string columns, quarantining lines with invalid quoting or structure."""
    records = exports.split_export_records(lines)
    quarantine(records.filter("reason IS NOT NULL").drop("fields"), output, "lines")
    return exports.export_records_to_columns(records)


def load_valid_cells(
    lines: DataFrame, output: str, strict: bool = False, years: range = YEARS
) -> DataFrame:
    """Unpivot valid lines to one row per cell, and quarantine invalid lines under ``output``.

    If ``strict`` is set, an invalid line fails the job instead.
    """
    rejected = positional.find_bad_lines(lines, years)
    if strict:
        raise_if_any_rejected(rejected)
    else:
        quarantine(rejected, output, "lines")
    return positional.unpivot_positional(lines, years)


def write_cells(lines: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Write one row per name and year from the valid lines to ``cells`` under ``output``."""
    return overwrite_table(load_valid_cells(lines, output, strict), f"{output}/cells")
