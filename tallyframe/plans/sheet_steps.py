"""Individual steps of the name sheet jobs, exposed as standalone queries for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.cluster import scratch_path
from tallyframe.functions.text import parse_tuple_line
from tallyframe.jobs.sheets import load_valid_export_columns
from tallyframe.operators import keyed, positional, wide
from tallyframe.plans.names import CELLS_SQL
from tallyframe.plans.sheets import CSV_UNPIVOT_POSITIONAL_SQL, lines_sql
from tallyframe.sinks import files
from tallyframe.sources.lines import read_lines
from tallyframe.sources.sheets import read_wide_csv
from tallyframe.sources.tables import load

_SHEETS = lines_sql("csv_lines")
_CHOSEN_YEARS = (1900, 1950, 2016)


def _load_sheets(spark: SparkSession, tables: str) -> DataFrame:
    return load(spark, tables, "name_counts")


def skip_header(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cleaned sheet lines without their headers."""
    return positional.skip_header(load(spark, tables, "csv_lines"))


SKIP_HEADER_SQL = f"WITH {_SHEETS} SELECT file_id, line_no, line FROM body"


def split_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Split each sheet line on every comma."""
    return positional.split_fields(skip_header(spark, tables)).drop("line")


SPLIT_FIELDS_SQL = f"WITH {_SHEETS} SELECT file_id, line_no, parts AS fields FROM body"


def parse_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each sheet line's first and last counts as integers, or null if missing or invalid."""
    raw_counts = split_fields(spark, tables).selectExpr(
        "file_id", "line_no", "get(fields, 1) AS y1900", "get(fields, 117) AS y2016"
    )
    return positional.parse_counts(raw_counts, ["y1900", "y2016"], strict=False)


PARSE_COUNTS_SQL = f"""WITH {_SHEETS}
SELECT file_id, line_no, part_values[2]::BIGINT AS y1900, part_values[118]::BIGINT AS y2016
FROM body"""


def unpivot_positional(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot valid sheet lines to one row per cell, without quarantining invalid lines."""
    return positional.unpivot_positional(load(spark, tables, "csv_lines"))


UNPIVOT_POSITIONAL_SQL = CSV_UNPIVOT_POSITIONAL_SQL


def union_inputs(spark: SparkSession, tables: str) -> DataFrame:
    """Union the sheet lines and the export lines."""
    return keyed.union_inputs(
        load(spark, tables, "csv_lines"), load(spark, tables, "export_lines")
    )


UNION_INPUTS_SQL = "SELECT * FROM csv_lines UNION ALL SELECT * FROM export_lines"


def drop_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Return valid export records as string columns, dropping the second, third and last two."""
    lines = load(spark, tables, "export_lines")
    output = scratch_path(spark, "columns")
    return wide.drop_positions(load_valid_export_columns(lines, output))


DROP_POSITIONS_SQL = f"""WITH {lines_sql("export_lines")}
SELECT fields[1] AS given_name, {", ".join(f"fields[{year - 1896}] AS y{year}" for year in wide.YEARS)}
FROM body WHERE len(fields) = 122"""


def filter_prefix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the rows whose name starts with MA, keeping all columns."""
    return wide.filter_prefix(_load_sheets(spark, tables), "given_name", "MA")


FILTER_PREFIX_SQL = "SELECT * FROM name_counts WHERE starts_with(given_name, 'MA')"


def select_years(spark: SparkSession, tables: str) -> DataFrame:
    """Select the key columns and the year columns for 1900, 1950 and 2016."""
    return wide.select_years(_load_sheets(spark, tables), _CHOSEN_YEARS)


SELECT_YEARS_SQL = "SELECT sheet_id, given_name, y1900, y1950, y2016 FROM name_counts"


def unpivot_years(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot the year columns to one row per cell, without writing the long table."""
    return wide.unpivot_years(_load_sheets(spark, tables))


UNPIVOT_YEARS_SQL = f"WITH {CELLS_SQL} SELECT * FROM cells"


def filter_years(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cells for 1900, 1950 and 2016. Selecting those columns first prunes the scan."""
    return wide.filter_years(
        wide.unpivot_years(select_years(spark, tables)), _CHOSEN_YEARS
    )


FILTER_YEARS_SQL = f"{UNPIVOT_YEARS_SQL} WHERE year IN ('1900', '1950', '2016')"


def sum_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Sum the counts per sheet."""
    return keyed.sum_by_key(unpivot_years(spark, tables), "sheet_id", "n")


SUM_BY_KEY_SQL = f"""WITH {CELLS_SQL}
SELECT sheet_id, sum(n)::BIGINT AS total FROM cells GROUP BY ALL"""


def sort_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Return each row's 2016 count, sorted by name in byte order."""
    return keyed.sort_by_key(
        wide.select_years(_load_sheets(spark, tables), [2016]), "given_name"
    )


SORT_BY_KEY_SQL = (
    "SELECT sheet_id, given_name, y2016 FROM name_counts ORDER BY 2 NULLS FIRST"
)


def column_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Return a single row with the sum of each year column."""
    return wide.sum_year_columns(_load_sheets(spark, tables)).toDF(
        *(f"y{year}" for year in wide.YEARS)
    )


COLUMN_TOTALS_SQL = r"SELECT sum(COLUMNS('^y\d{4}$'))::BIGINT FROM name_counts"


def people_per_year(spark: SparkSession, tables: str) -> DataFrame:
    """Sum the counts per year across all typed sheets."""
    return wide.people_per_year(_load_sheets(spark, tables))


PEOPLE_PER_YEAR_SQL = f"""WITH {CELLS_SQL}
SELECT year, sum(n)::BIGINT AS total FROM cells GROUP BY ALL"""


def people_with_prefix(spark: SparkSession, tables: str) -> DataFrame:
    """Sum the counts per year for names that start with MA."""
    return wide.count_people_with_prefix(_load_sheets(spark, tables), "MA", wide.YEARS)


PEOPLE_WITH_PREFIX_SQL = f"""WITH {CELLS_SQL}
SELECT year, sum(n)::BIGINT AS total FROM cells WHERE starts_with(given_name, 'MA') GROUP BY ALL"""


def write_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Write the typed sheets as CSV and read them back."""
    sheets = _load_sheets(spark, tables)
    output = scratch_path(spark, "csv")
    files.write_csv(sheets, output)
    return read_wide_csv(spark, output, sheets.schema, multi_line=True)


WRITE_CSV_SQL = "SELECT * FROM name_counts"


def write_key_value(spark: SparkSession, tables: str) -> DataFrame:
    """Write the year totals as ``year<TAB>total`` lines and read them back."""
    output = scratch_path(spark, "key-value")
    files.write_key_value(people_per_year(spark, tables), output)
    return spark.read.csv(output, "year string, total bigint", sep="\t")


WRITE_KEY_VALUE_SQL = PEOPLE_PER_YEAR_SQL


def write_tuples(spark: SparkSession, tables: str) -> DataFrame:
    """Write the year totals for a name prefix as ``(year,total)`` lines and read them back."""
    output = scratch_path(spark, "tuples")
    files.write_tuples(people_with_prefix(spark, tables), output)
    lines = read_lines(spark, output)
    return lines.select(*parse_tuple_line(lines["line"])).toDF("year", "total")


WRITE_TUPLES_SQL = PEOPLE_WITH_PREFIX_SQL
