"""Read CSV name sheets as wide tables with a name column followed by one column per year."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, format_string, get
from pyspark.sql.types import StructType

from tallyframe.functions.csv import as_integer, unquoted_fields
from tallyframe.operators.labelled import extract_file_headers
from tallyframe.operators.positional import parse_positional, skip_header
from tallyframe.operators.wide import YEARS, cells_to_columns
from tallyframe.sources.lines import Paths, to_path_list, read_lines, read_split_lines


def read_wide_csv(
    spark: SparkSession,
    paths: Paths,
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header, inferring the schema in an extra pass if none is given.

    Each file's header is validated, so reordered columns fail the read instead of assigning
    counts to the wrong years. ``multi_line`` allows line breaks inside quoted fields, but
    limits parallelism to one task per file. For sheets split into part files, see
    `read_prepared_csv`.
    """
    return spark.read.csv(
        to_path_list(paths),
        schema=schema,
        header=True,
        inferSchema=schema is None,
        enforceSchema=False,
        escape='"',
        # Any non-default null marker keeps a quoted empty name distinct from null.
        nullValue="\0",
        multiLine=multi_line,
    )


def read_prepared_csv(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read sheets that share a header, including prepared exports whose later parts omit it.

    All columns except the name are parsed as integers, with null for invalid values. Lines with
    malformed quoting are dropped. Raises `ValueError` if a sheet's header is missing or differs.
    """
    lines = read_split_lines(spark, paths)
    headers = [
        row.header
        for row in extract_file_headers(lines).select("header").distinct().take(2)
    ]
    if len(headers) != 1 or headers[0] is None:
        raise ValueError(
            f"the sheets must all start with the same header, not with {headers}"
        )
    name_col, *count_cols = next(csv.reader(headers))
    records = (
        skip_header(lines).select(unquoted_fields(col("line")).alias("fields")).dropna()
    )
    counts = (
        as_integer(get("fields", i)).alias(column)
        for i, column in enumerate(count_cols, 1)
    )
    return records.select(col("fields")[0].alias(name_col), *counts)


def read_positional_csv(
    spark: SparkSession, paths: Paths, years: range = YEARS, strict: bool = True
) -> DataFrame:
    """Read sheets with an optional header, mapping fields after the name to ``years`` by position.

    Extra fields are ignored. A line with too few fields or a non-integer count fails any action
    on the result, or is skipped if ``strict`` is false. Validation runs in a filter so that
    column pruning cannot remove it.
    """
    parsed = parse_positional(read_lines(spark, paths), years)
    error_message = format_string("bad line in %s: %s", "file_path", "line")
    is_valid = col("cells").isNotNull()
    validated = parsed.filter(
        assert_true(is_valid, error_message).isNull() if strict else is_valid
    )
    return cells_to_columns(validated, "given_name", years)
