"""Queries over the raw lines of name sheets (``csv_lines``) and exports (``export_lines``).

The tables store one row per file line. The commands ``prepare-exports``, ``export-report``,
``year-totals``, ``watch-year-totals``, ``prefix-total``, ``unpivot-sheets`` and
``combine-sheets`` run the same jobs directly on the source files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.cluster import scratch_path
from tallyframe.jobs import sheets as jobs
from tallyframe.operators import labelled, positional
from tallyframe.sources.sheets import read_wide_csv
from tallyframe.sources.tables import load, load_stream
from tallyframe.streaming.sheets import start_year_totals, totals_table

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'


def lines_sql(table: str) -> str:
    """Build the shared CTEs ``lines`` (cleaned and parsed), ``body`` and ``first_lines``."""
    as_integer = (
        "CASE WHEN regexp_full_match(f, '[+-]?[0-9]+') THEN try_cast(f AS INTEGER) END"
    )
    return rf"""
cleaned AS (
    SELECT file_id, line_no,
           regexp_replace(regexp_replace(line, '^\x{{FEFF}}', ''), '\r$', '') AS line
    FROM {table}
), lines AS (
    SELECT *, string_split(line, ',') AS parts,
           CASE WHEN regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*')
                THEN regexp_extract_all(',' || line, ',{_FIELD_PATTERN}', 1) END AS written,
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN written] AS fields,
           [{as_integer} FOR f IN parts] AS part_values,
           [{as_integer} FOR f IN fields] AS field_values
    FROM cleaned
), body AS (
    SELECT *, list_count(part_values[2:118]) = 117 AS is_good
    FROM lines WHERE NOT starts_with(line, 'JMÉNO,')
), first_lines AS (
    SELECT * FROM lines QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id)
)"""


_SHEETS = lines_sql("csv_lines")
_EXPORTS = lines_sql("export_lines")


def export_prepare_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Drop the second, third and last two fields from each export line."""
    return jobs.prepare_exports(
        load(spark, tables, "export_lines"), scratch_path(spark, "sheets")
    )


EXPORT_PREPARE_CSV_SQL = f"""WITH {_EXPORTS}
SELECT file_id, line_no, array_to_string(written[1:1] || written[4:-3], ',') AS line
FROM lines WHERE len(written) >= 5"""


def export_to_year_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report year totals from the raw exports, overall and for names that start with MA."""
    output = scratch_path(spark, "export-report")
    jobs.report_exports(load(spark, tables, "export_lines"), output)
    schema = "year string, total bigint, prefix_total bigint, prefix_share double"
    return read_wide_csv(spark, f"{output}/report", schema)


EXPORT_TO_YEAR_REPORT_SQL = f"""WITH {_EXPORTS}, cells AS (
    SELECT fields[1] AS given_name, unnest(range(1900, 2017))::VARCHAR AS year,
           unnest(field_values[4:120]) AS n
    FROM body WHERE len(fields) = 122 AND list_count(field_values[4:120]) = 117
)
SELECT year, sum(n)::BIGINT AS total,
       sum(if(starts_with(given_name, 'MA'), n, 0))::BIGINT AS prefix_total,
       prefix_total / nullif(total, 0) AS prefix_share
FROM cells GROUP BY year"""


def year_totals_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write the totals per birth year across all sheets as a TSV report and read it back."""
    output = scratch_path(spark, "year-totals")
    jobs.report_year_totals(load(spark, tables, "csv_lines"), output)
    return spark.read.csv(output, "year string, total bigint", sep="\t")


def csv_unpivot_positional(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot to one row per valid line and year, deriving the year from the field position."""
    return jobs.load_valid_cells(
        load(spark, tables, "csv_lines"), scratch_path(spark, "cells")
    )


CSV_UNPIVOT_POSITIONAL_SQL = f"""WITH {_SHEETS}
SELECT file_id, line_no, unnest(range(1900, 2017))::VARCHAR AS year, parts[1] AS given_name,
       unnest(part_values[2:118])::BIGINT AS n
FROM body WHERE is_good"""

YEAR_TOTALS_JOB_SQL = f"""
SELECT year, sum(n)::BIGINT AS total FROM ({CSV_UNPIVOT_POSITIONAL_SQL}) GROUP BY year"""


def year_totals_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Process all sheets as a stream and return the stored year totals."""
    output = scratch_path(spark, "year-totals")
    start_year_totals(
        load_stream(spark, tables, "csv_lines"), output
    ).awaitTermination()
    return totals_table(spark, output).read()


YEAR_TOTALS_STREAM_SQL = f"""
SELECT year, sum(n)::BIGINT AS total, count(*) FILTER (n <> 0) AS n_lines
FROM ({CSV_UNPIVOT_POSITIONAL_SQL}) GROUP BY year"""


def prefix_total_job(spark: SparkSession, tables: str) -> DataFrame:
    """Count people born in 2016 whose name starts with MA, in sheets with the standard header."""
    return jobs.report_prefix_total(
        load(spark, tables, "csv_lines"), scratch_path(spark, "prefix")
    )


PREFIX_TOTAL_JOB_SQL = f"""WITH {_SHEETS}
SELECT '2016' AS year, sum(field_values[118])::BIGINT AS total
FROM lines
WHERE starts_with(fields[1], 'MA') AND file_id IN (
    SELECT file_id FROM first_lines WHERE line = 'JMÉNO,' || array_to_string(range(1900, 2017), ',')
)
HAVING count(*) > 0"""


def prefix_total_by_label(spark: SparkSession, tables: str) -> DataFrame:
    """Count people born in 2016 whose name starts with MA, resolving the column by header label."""
    lines = load(spark, tables, "csv_lines")
    output = scratch_path(spark, "prefix")
    return jobs.report_prefix_total(lines, output, by_label=True)


PREFIX_TOTAL_BY_LABEL_SQL = f"""WITH {_SHEETS}, accepted AS (
    SELECT file_id, list_position(fields, '2016') AS place FROM first_lines
    WHERE fields[1] = 'JMÉNO' AND len([f FOR f IN fields IF f = '2016']) = 1
)
SELECT '2016' AS year, (SELECT count(*) FROM accepted) AS n_files,
       sum(field_values[place])::BIGINT AS total
FROM lines JOIN accepted USING (file_id) WHERE starts_with(fields[1], 'MA')"""


def csv_bad_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return each line that would fail the year totals job in strict mode, with its first error."""
    return positional.find_bad_lines(load(spark, tables, "csv_lines")).drop("line")


CSV_BAD_LINES_SQL = f"""WITH {_SHEETS}, bad AS (
    SELECT *, if(len(parts) >= 118, list_position(part_values[2:118], NULL), NULL) AS place
    FROM body WHERE NOT is_good
)
SELECT file_id, line_no, len(parts)::INTEGER AS n_fields,
       if(len(parts) < 118, 'short', 'not_integer') AS reason,
       (1899 + place)::VARCHAR AS bad_year, parts[place + 1] AS bad_text
FROM bad"""


def csv_infer_column_types(spark: SparkSession, tables: str) -> DataFrame:
    """Infer each sheet's column types to identify non-numeric year columns."""
    return labelled.infer_column_types(load(spark, tables, "csv_lines"))


CSV_INFER_COLUMN_TYPES_SQL = rf"""WITH {_SHEETS}, labels AS (
    SELECT file_id, generate_subscripts(parts, 1)::INTEGER AS column_no, unnest(parts) AS label
    FROM first_lines WHERE starts_with(line, 'JMÉNO,')
), cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS column_no, nullif(unnest(fields), '') AS v
    FROM body
), typed AS (SELECT *, regexp_full_match(v, '[+-]?[0-9]+') AS whole FROM cells WHERE v IS NOT NULL)
SELECT file_id, labels.column_no, label, count(v) AS n_values,
       CASE WHEN count(v) = 0 THEN 'string'
            WHEN bool_and(whole AND try_cast(v AS INTEGER) IS NOT NULL) THEN 'int'
            WHEN bool_and(whole AND try_cast(v AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
            THEN 'double' ELSE 'string' END AS column_type
FROM labels LEFT JOIN typed USING (file_id, column_no)
GROUP BY ALL"""


def csv_union_by_header(spark: SparkSession, tables: str) -> DataFrame:
    """Compute year totals by header label across sheets with different year ranges or order."""
    return jobs.combine_sheets(
        load(spark, tables, "csv_lines"), scratch_path(spark, "combined")
    )


CSV_UNION_BY_HEADER_SQL = f"""WITH {_SHEETS}, labels AS (
    SELECT file_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS year
    FROM first_lines
    WHERE regexp_full_match(line, 'JMÉNO(,[0-9]{{4}})+') AND list_unique(parts) = len(parts)
), cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS place, unnest(field_values) AS n FROM body
)
SELECT year, count(DISTINCT file_id) AS n_files, count(n) AS n_cells, sum(n)::BIGINT AS total
FROM labels LEFT JOIN cells USING (file_id, place) WHERE place > 1 GROUP BY year"""


def csv_reading_mismatches(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each sheet's 2016 totals computed by column position and by header label."""
    return labelled.compare_position_and_label_totals(
        load(spark, tables, "csv_lines"), 2016
    )


CSV_READING_MISMATCHES_SQL = f"""WITH {_SHEETS}, places AS (
    SELECT file_id, if(starts_with(line, 'JMÉNO,'), list_position(parts, '2016'), NULL) AS place
    FROM first_lines
)
SELECT file_id, (sum(part_values[118]) FILTER (is_good))::BIGINT AS by_position,
       sum(field_values[place])::BIGINT AS by_label,
       by_position IS NOT DISTINCT FROM by_label AS agree
FROM places LEFT JOIN body USING (file_id) GROUP BY file_id"""
