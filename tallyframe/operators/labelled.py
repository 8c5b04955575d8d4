"""Parse name sheet lines as quoted CSV records, resolving columns by each file's header.

Inputs have the schema ``(file_id, line_no, line)`` and may be divided into file splits. Records
are aggregated by file and column before the join to their headers, which avoids shuffling lines
and keeps a large file from becoming a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    get,
    lit,
    map_from_arrays,
    min_by,
    posexplode,
    posexplode_outer,
    size,
    split,
    struct,
    try_element_at,
    when,
)

from tallyframe.cluster import materialize
from tallyframe.functions.csv import (
    COLUMN_TYPES,
    as_integer,
    is_well_quoted,
    type_rank,
    unquoted_fields,
)
from tallyframe.operators.keyed import sum_by_key
from tallyframe.operators.positional import (
    HEADER_PREFIX,
    clean_lines,
    parse_positional,
    skip_header,
)
from tallyframe.operators.splits import (
    get_line_partition_columns,
    with_file_line_numbers,
)
from tallyframe.operators.wide import NAME_LABEL, YEARS, explode_cells


def _with_header_column(lines: DataFrame, also_quoted: bool = False) -> DataFrame:
    """Clean the lines and add ``header``: the text of a header line, otherwise null."""
    line = col("line")
    is_quoted = lit(also_quoted) & line.startswith(f'"{NAME_LABEL}",')
    return clean_lines(lines).withColumn(
        "header", when(line.startswith(HEADER_PREFIX) | is_quoted, line)
    )


def get_first_headers(candidates: DataFrame) -> DataFrame:
    """Return each file's earliest ``header`` value from ``(file_id, line_no, header)`` rows."""
    sort_key = struct(*get_line_partition_columns(candidates), "line_no")
    return candidates.groupBy("file_id").agg(min_by("header", sort_key).alias("header"))


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return ``(file_id, header)`` per file, with null if the first line is not a header."""
    # Pre-aggregate with a hash aggregate: `min_by` needs a sort when its result is a string.
    first_line_no = F.min("line_no").alias("line_no")
    return get_first_headers(
        _with_header_column(lines)
        .groupBy(*get_line_partition_columns(lines), "header")
        .agg(first_line_no)
    )


def is_standard_header(years: range = YEARS) -> Column:
    """Check whether ``header`` lists exactly the given years, in order."""
    return col("header").eqNullSafe(",".join([NAME_LABEL, *map(str, years)]))


def is_year_header() -> Column:
    """Check whether ``header`` lists distinct four-digit years, in any order."""
    header = col("header")
    labels = split("header", ",")
    return (
        header.isNotNull()
        & header.rlike(rf"\A{NAME_LABEL}(?:,[0-9]{{4}})++\z")
        & (size(array_distinct(labels)) == size(labels))
    )


def has_label(year: int) -> Column:
    """Check whether ``header`` is a CSV record that contains the year exactly once."""
    matching_labels = F.filter(
        unquoted_fields(col("header")), lambda label: label == str(year)
    )
    return size(matching_labels).eqNullSafe(1)


def find_rejected_files(headers: DataFrame, is_valid: Column) -> DataFrame:
    """Return files with a missing or invalid header, along with the rejection ``reason``."""
    reason = when(col("header").isNull(), "no_header").otherwise("unexpected_header")
    return headers.filter(~is_valid).withColumn("reason", reason)


def _explode_header_labels(headers: DataFrame) -> DataFrame:
    return headers.select(
        "file_id", posexplode(split("header", ",")).alias("field", "label")
    )


def _compute_column_stats(lines: DataFrame) -> DataFrame:
    """Compute statistics per file and field position. Catalyst prunes unused aggregates."""
    records = skip_header(lines).withColumn("values", unquoted_fields(col("line")))
    values = explode_cells(records, "values", "file_id").toDF(
        "file_id", "field", "text"
    )
    typed = values.filter(col("text") != "").withColumns(
        {"n": as_integer(col("text")), "type_rank": type_rank(col("text"))}
    )
    return typed.groupBy("file_id", "field").agg(
        count("*").alias("n_values"),
        F.max("type_rank").alias("type_rank"),
        count("n").alias("n_cells"),
        F.sum("n").alias("total"),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values in each labelled column of each file."""
    columns = _explode_header_labels(extract_file_headers(lines)).join(
        _compute_column_stats(lines), ["file_id", "field"], "left"
    )
    column_type = coalesce(get(lit(list(COLUMN_TYPES)), "type_rank"), lit("string"))
    return columns.select(
        "file_id",
        (col("field") + 1).alias("column_no"),
        "label",
        coalesce("n_values", lit(0)).alias("n_values"),
        column_type.alias("column_type"),
    )


def sum_by_label(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """``(year, n_files, n_cells, total)`` over files whose years differ in range or order."""
    year_columns = _explode_header_labels(headers.filter(is_year_header())).filter(
        col("field") > 0
    )
    return (
        year_columns.join(_compute_column_stats(lines), ["file_id", "field"], "left")
        .groupBy(col("label").alias("year"))
        .agg(
            count("*").alias("n_files"),
            coalesce(F.sum("n_cells"), lit(0)).alias("n_cells"),
            F.sum("total").alias("total"),
        )
    )


def summarize_for_prefix(
    lines: DataFrame, prefix: str, field_index: int | None = None
) -> DataFrame:
    """Pre-aggregate lines in a single scan for the prefix total and its quarantine outputs.

    For each file or split, the summary has one row per distinct ``header`` and one per malformed
    (``broken``) line. For records matching the prefix, it holds the ``total`` of the field at
    ``field_index``, or of every field if no index is given.
    """
    line, values = col("line"), col("values")
    may_match = col("header").isNull() & (
        line.startswith(prefix) | line.startswith('"')
    )
    selected_values = values if field_index is None else array(get(values, field_index))
    return (
        _with_header_column(lines, also_quoted=True)
        .withColumn("broken", when(~is_well_quoted(line), struct("line_no", "line")))
        .withColumn("values", when(may_match, unquoted_fields(line)))
        .select(
            "*", posexplode_outer(when(values[0].startswith(prefix), selected_values))
        )
        .withColumn("field", col("pos") + (field_index or 0))
        .groupBy(*get_line_partition_columns(lines), "header", "broken", "field")
        .agg(
            F.min("line_no").alias("line_no"),
            expr("count_if(coalesce(pos, 0) = 0) AS n_lines"),
            F.sum(as_integer(col("col"))).alias("total"),
        )
    )


def compute_prefix_total(
    summary: DataFrame, valid_headers: DataFrame, year: int
) -> DataFrame:
    """Return ``(year, total)`` for files in ``valid_headers``, or no rows if nothing matches."""
    field_index = array_position(unquoted_fields(col("header")), str(year)) - 1
    matches = summary.join(
        valid_headers.withColumn("field", field_index),
        ["file_id", "field"],
        "left_semi",
    )
    return sum_by_key(matches.withColumn("year", lit(str(year))), "year", "total")


def find_malformed_csv_lines(summary: DataFrame) -> DataFrame:
    """Return the lines in a prefix summary that are not complete CSV records."""
    malformed = summary.filter("broken IS NOT NULL").select(
        *get_line_partition_columns(summary), "broken.*"
    )
    return with_file_line_numbers(malformed, summary).withColumn(
        "reason", lit("broken_quoting")
    )


def compare_position_and_label_totals(
    lines: DataFrame, year: int, years: range = YEARS
) -> DataFrame:
    """Return each file's year total ``by_position`` and ``by_label``, and whether they ``agree``.

    The year appears at only a few distinct field indices across headers. Each file is summed at
    all of those indices in one pass, and its own header determines which sum to use.
    """
    field_index = (array_position(split("header", ","), str(year)) - 1).cast("int")
    files = materialize(
        extract_file_headers(lines).select("file_id", field_index.alias("place"))
    )
    field_indices = files.agg(collect_set("place")).collect()[0][0]
    sum_exprs = [
        F.sum(as_integer(get("values", field_index))) for field_index in field_indices
    ]
    sums = (
        parse_positional(lines, years)
        .withColumn("values", unquoted_fields(col("line")))
        .groupBy("file_id")
        .agg(
            F.sum(col("cells")[years.index(year)]).alias("by_position"),
            map_from_arrays(lit(field_indices), array(*sum_exprs)).alias("at_place"),
        )
    )
    by_label = try_element_at(col("at_place").cast("map<int, bigint>"), "place")
    return (
        files.join(sums, "file_id", "left")
        .select("file_id", "by_position", by_label.alias("by_label"))
        .withColumn("agree", expr("by_position <=> by_label"))
    )
