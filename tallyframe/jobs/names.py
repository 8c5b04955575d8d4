"""Jobs that export or reshape the typed name table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyframe.folders import require_absent
from tallyframe.operators import wide
from tallyframe.operators.keyed import union_inputs
from tallyframe.operators.names import compute_name_totals
from tallyframe.operators.running import sort_and_number
from tallyframe.sinks.files import write_csv, write_key_value

_LONG_SCHEMA = "sheet_id bigint, given_name string, n bigint, year string"


def write_long_table(sheets: DataFrame, output: str) -> None:
    """Unpivot sheets to one row per cell and overwrite ``output``, partitioned by year.

    Each decade is unpivoted by a separate column-pruned scan. This needs no shuffle,
    and each task sorts and writes 10x its input rows rather than over 100x.
    """
    decade_dfs = (
        wide.select_years(sheets, years) for years in wide.group_years_by_decade(sheets)
    )
    long_df = union_inputs(*map(wide.unpivot_years, decade_dfs))
    # Partition directory names are unchanged, but the writer sorts ints much faster than strings.
    int_year_df = long_df.withColumn("year", col("year").cast("int"))
    int_year_df.write.parquet(output, mode="overwrite", partitionBy="year")


def read_long_table(
    spark: SparkSession, path: str, years: wide.Years | None = None
) -> DataFrame:
    """Read ``(sheet_id, given_name, year, n)``, pruning partitions to ``years`` if given."""
    stored_df = spark.read.schema(_LONG_SCHEMA).parquet(path)
    long_df = stored_df.select("sheet_id", "given_name", "year", "n")
    return long_df if years is None else wide.filter_years(long_df, years)


def extract_prefix(
    sheets: DataFrame, output: str, prefix: str = "MA", years: wide.Years = (2016,)
) -> DataFrame:
    """Write the selected years for names matching a prefix as CSV and return the rows."""
    filtered_df = wide.select_years(
        wide.filter_prefix(sheets, "given_name", prefix), years
    )
    year_cols = wide.get_year_columns(filtered_df).values()
    extract_df = filtered_df.withColumns(
        {name: col(name).cast("bigint") for name in year_cols}
    )
    write_csv(extract_df, output)
    return extract_df


def report_name_totals(sheets: DataFrame, output: str) -> DataFrame:
    """Write ``name<TAB>total`` lines in byte order to a new directory; return the numbered rows."""
    require_absent(sheets.sparkSession, output)
    totals = sort_and_number(compute_name_totals(sheets), ["given_name"], "row_no")
    write_key_value(totals.drop("row_no"), output)
    return totals
